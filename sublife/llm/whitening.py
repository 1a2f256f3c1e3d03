"""Whitening of embeddings: uncorrelated leading components of variance one.

The covariance of the distinct vectors is summed up over all workers; its leading
eigenvectors come from spectrum slicing (``spectrum``).  Only tables of the
vectors' dimensions reach the driver, whatever the number of rows.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublife.llm.spectrum import leading_eigenpairs
from sublife.llm.storage import stored
from sublife.llm.vectors import matrix, whole_numbers, whole_vectors, within_range

SCALE, OFFSET = 64, 1_000_000
RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


@dataclasses.dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` distinct points: their sums by dimension and the leading components."""

    n: int
    sums: np.ndarray
    #: Eigenvectors as columns, each divided by the root of its eigenvalue.
    axes: np.ndarray
    #: Share of the total variance of each component.
    explained: np.ndarray
    #: Largest difference between the covariance of the whitened points and the identity.
    identity_error: float = 0.0

    def centred(self, points: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each point from the mean, exact."""
        return self.n * points - self.sums


def learn(points: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from the distinct values of ``point`` (array<long>, equal lengths); None without rows."""
    distinct = stored(points.select("point").distinct(), "points")
    sums = (distinct.mapInArrow(_sums, "place int, n long, total long").groupBy("place")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect())
    if not sums:
        return None
    found = Whitening(sums[0]["n"], np.array([r["total"] for r in sums]), np.eye(len(sums)), np.empty(0))
    covariance = _covariance(distinct, found)
    values, vectors = leading_eigenpairs(covariance, components)
    found = dataclasses.replace(found, axes=vectors / np.sqrt(values), explained=values / max(np.trace(covariance), 1e-300))
    error = np.abs(_covariance(distinct, found) - np.eye(len(values))).max(initial=0) if len(values) else 0.0
    return dataclasses.replace(found, identity_error=float(error))


def whitened(points: DataFrame, learned: Whitening) -> DataFrame:
    """One row per row of ``points`` (vec_id, point) and component, numbered from 1 by falling variance.

    ``deviation`` is the squared distance from the mean times n squared.  There are
    fewer components where the points vary in fewer directions, and none if all are equal.
    """
    def project(batches):
        for batch in batches:
            centred = learned.centred(matrix(batch.column("point"), np.int64))
            values = centred / learned.n @ learned.axes
            rows, components = values.shape
            owners = pa.array(np.repeat(np.arange(rows), components))
            squares = pa.array(_squares(centred), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(owners), pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * components, learned.n)), squares.take(owners), pa.array(values.ravel()),
                 pa.array(np.tile(learned.explained, rows)), pa.array(np.full(rows * components, learned.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return points.select("vec_id", "point").mapInArrow(project, RESULT)


def _squares(centred: np.ndarray) -> np.ndarray:
    """Exact sums of squares as Python integers: each value is split so that no partial sum exceeds 64 bits."""
    high, low = centred >> 24, centred & (1 << 24) - 1
    parts = [(a * b).sum(axis=1).astype(object) for a, b in ((high, high), (high, low), (low, low))]
    return parts[0] * 2**48 + parts[1] * 2**25 + parts[2]


def _sums(batches):
    for batch in batches:
        points = matrix(batch.column("point"), np.int64)
        if len(points):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(points.shape[1], dtype=np.int32)), pa.array(np.full(points.shape[1], len(points))),
                 pa.array(points.sum(axis=0))], ["place", "n", "total"])


def _covariance(points: DataFrame, learned: Whitening) -> np.ndarray:
    """Covariance of the points after centring and projecting them on ``learned.axes``."""
    size = learned.axes.shape[1]
    upper = np.triu_indices(size)

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            values = learned.centred(matrix(batch.column("point"), np.int64)) / learned.n @ learned.axes if len(batch) else total
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "total"])

    cells = points.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    found = np.zeros((size, size))
    at = cells.column("cell").to_numpy()
    found[upper[0][at], upper[1][at]] = cells.column("total").to_numpy() / learned.n
    return np.maximum(found, found.T) if size == 1 else found + np.triu(found, 1).T


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen whitened components of every usable vector of ``embeddings``.

    Components become whole numbers in steps of 1/64, so the mean and the
    deviations are exact.  Vectors with null, infinite or far too large (2**21)
    components, or of another length than most, are left out.  ``deviation`` is
    null where it exceeds a long.
    """
    vectors = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet")).where(within_range(F.col("embedding"), SCALE))
    points = vectors.select("vec_id", whole_numbers(F.col("embedding"), SCALE, OFFSET).alias("point"))
    learned = learn(points)
    if learned is None:
        return spark.createDataFrame([], RESULT.replace("decimal(38,0)", "long"))
    return whitened(points, learned).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
