"""Incremental daily top-up totals from the top-up feed read as a stream.

A top-up counts once, however often and late it is loaded again, and in the day
on which it was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path
from ..sources.tables import Tables, table_location
from .counted_once import run_available, table_stream


def run_daily_totals(spark: SparkSession, feed: str, out_path: str, checkpoint: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Process everything newly available in the feed and return the totals; ``max_files`` caps the files per micro-batch."""
    rows = table_stream(spark, feed, "topups", max_files).select(
        "topup_id", F.to_date("topup_at").alias("day"), "channel", F.lit(1).cast("long").alias("topups"), "amount")
    return run_available(rows, ["topup_id"], ["day", "channel"], {"topups": F.sum, "amount": F.sum}, out_path, checkpoint)


def topup_stream_daily_totals_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the incremental load over the top-up table under ``root``."""
    out = table_path(spark, Tables(spark, root).own_name("topup_daily_totals"), out_dir)
    return run_daily_totals(spark, table_location(root, "topups"), out)


TOPUP_STREAM_DAILY_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT * FROM topups)
SELECT CAST(topup_at AS DATE) AS day, channel, count(*) AS topups, sum(amount) AS amount
FROM t GROUP BY 1, 2
"""
