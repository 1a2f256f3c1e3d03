"""Tables of embedding vectors: choosing usable rows and reading them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole-number components stay below this size, so that squared distances fit a long.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """(vec_id, embedding) of the rows whose vector has no null, NaN or infinite component.

    All vectors returned have ``length`` components; by default this is the most
    frequent length (the greater one on ties).  Null and empty vectors are left out.
    """
    found = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
             .where(F.size("embedding") > 0).where(F.forall("embedding", lambda c: F.abs(c) < float("inf"))))
    if length is None:
        sizes = found.groupBy(F.size("embedding").alias("size")).count()
        most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
        length = most["size"] if most else 0
    return found.where(F.size("embedding") == length)


def whole_numbers(embedding: Column, scale: int, offset: int = 0) -> Column:
    """Each component c as the long ``floor(scale * c) + offset``."""
    return F.transform(embedding, lambda c: F.floor(scale * c.cast("double")) + offset)


def within_range(embedding: Column, scale: int) -> Column:
    """Whether all components stay small enough to be used as whole numbers."""
    return F.forall(embedding, lambda c: F.abs(c) < LARGEST // scale)


def matrix(column: pa.Array, dtype=None) -> np.ndarray:
    """The rows of a list column of equal lengths, one below the other."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1)).astype(dtype or values.dtype)
