"""Reading texts in bounded batches, and intermediate tables in the folder that every executor can read."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sublife.session import checkpoint_dir


BATCH_BYTES = 4 << 20


def bounded_batches(spark: SparkSession) -> None:
    """From now on, Spark hands Python at most about 4 MB at once, or one row, however long texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def texts(docs: DataFrame, *more: Column) -> DataFrame:
    """The columns doc_id and text of ``docs``, and ``more``, to be read by Python in bounded batches."""
    bounded_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """``df`` written once as Parquet and read back.

    This cuts the lineage: a lost executor costs no recomputation beyond the
    tasks that read the files.  ``options`` go to the Parquet writer.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(keys: DataFrame, most: int = 1 << 20) -> DataFrame:
    """A stored list of keys, to be broadcast if it has at most ``most`` rows.

    A longer list is joined by a shuffle instead.
    """
    return F.broadcast(keys) if keys.count() <= most else keys
