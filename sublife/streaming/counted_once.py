"""Totals over an endless feed in which any row may arrive again, however late.

The keys counted so far are stored by month, in place of stream state that would grow
for ever.  A micro-batch looks only at the months that its own rows belong to and
keeps the rows that are new; their totals are added to those of earlier batches.
A batch that is run again after a failure finds the same new rows and replaces
what it wrote.  The stream's progress lies in the table's own folder: table and
progress are only right together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.calendar import month_key
from ..sources.published import files_at, publish, published, read_published
from ..sources.schemas import SCHEMAS

#: Totals of so many batches are merged into one table.
BATCHES_APART = 32


def table_stream(spark: SparkSession, location: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table's Parquet file, or folder of files, as a stream.

    The stream reader takes folders and patterns, so the location is given as
    a pattern that only it fits.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    location = location.rstrip("/")
    return reader.parquet(f"{location[:-1]}[{location[-1]}]")


def run_available(rows: DataFrame, key: Sequence[str], groups: Sequence[str], measures: dict[str, Callable[[str], Column]],
                  path: str, checkpoint: str | None = None) -> DataFrame:
    """Process all that is new in the stream ``rows``; return the totals of every group so far.

    ``rows`` has a ``day``, which never changes for one ``key``.  ``measures`` names
    columns of ``rows`` and how they combine, such as ``F.sum``.
    """
    spark = rows.sparkSession
    types = dict(rows.dtypes)

    def totals(found: DataFrame) -> DataFrame:
        return found.groupBy(*groups).agg(*(combine(m).cast(types[m]).alias(m) for m, combine in measures.items()))

    schema = totals(spark.createDataFrame([], rows.schema)).schema

    def write(batch: DataFrame, number: int) -> None:
        earlier = [n for n in published(f"{path}/totals") if n != str(number)]
        if len(earlier) > BATCHES_APART:
            publish(totals(read_published(spark, f"{path}/totals", schema, earlier)), f"{path}/totals")
        new = batch.dropDuplicates([*key, "day"])
        if files_at(path)[0].exists(files_at(path)[1](f"{path}/counted")):
            months = [r["month"] for r in batch.select(month_key("day").alias("month")).distinct().collect()]
            stored = StructType(list(rows.schema)).add("batch", "long").add("month", "integer")
            counted = spark.read.schema(stored).parquet(f"{path}/counted")
            counted = counted.where((F.col("batch") < number) & F.col("month").isin(months)).select(*key, "day")
            new = new.join(counted, [*key, "day"], "left_anti")
        target = f"{path}/counted/batch={number}"
        (new.withColumn("month", month_key("day")).hint("rebalance", "month")
         .write.mode("overwrite").partitionBy("month").parquet(target))
        publish(totals(spark.read.schema(rows.schema).parquet(target)), f"{path}/totals", str(number))

    (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint or f"{path}/_progress")
     .trigger(availableNow=True).start().awaitTermination())
    return totals(read_published(spark, f"{path}/totals", schema))
