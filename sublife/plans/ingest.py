"""Feed loads, monthly roll-ups and descriptive statistics of the top-up feed.

Loads validate the declared schema before any work, remove double loads and
write period-partitioned tables with dynamic partition overwrite, so a rerun
replaces its slice instead of appending a second copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import date_lit, month_key, shift_day
from ..functions.text import blank_to_null
from ..operators.aggregates import describe, favourite
from ..session import table_path
from ..sources.schemas import NETWORK_COLUMNS, SCHEMAS
from ..sources.sinks import overwrite_partitions
from ..sources.tables import Tables, own_name
from .quality import DEFAULT_AS_OF

QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


# ---- loads ------------------------------------------------------------------------

def clean_topups(topups: DataFrame) -> DataFrame:
    """One row per topup_id, with is_late when loaded in a later month."""
    return (topups.dropDuplicates(["topup_id"])
            .withColumn("is_late", (F.col("period") != month_key("topup_at")).cast("int")))


def clean_snapshot(snapshot: DataFrame, periods: Sequence[int] | None = None) -> DataFrame:
    """Blank text as null, then exact repeats removed."""
    rows = snapshot if periods is None else snapshot.where(F.col("period").isin(list(periods)))
    text = {f.name for f in SCHEMAS["subscriber_snapshot"].fields if f.dataType.simpleString() == "string"}
    return rows.select(*[blank_to_null(c).alias(c) if c in text else F.col(c)
                         for c in snapshot.columns]).distinct()


def voice_monthly(voice: DataFrame) -> DataFrame:
    """Monthly voice per (line, service, period, direction) from daily rows."""
    return (voice.groupBy("subscriber_id", "service", month_key("day").alias("period"), "direction")
            .agg(F.sum("calls").alias("calls"), F.sum("duration").alias("duration"),
                 F.sum("normal_calls").alias("normal_calls"), F.sum("failed_calls").alias("failed_calls"),
                 F.countDistinct("day").alias("days")))


def data_monthly(data: DataFrame) -> DataFrame:
    """Monthly data per (line, service, period); null byte counts count as 0."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ["total_bytes", *NETWORK_COLUMNS]]
    return (data.groupBy("subscriber_id", "service", month_key("day").alias("period"))
            .agg(*sums, F.countDistinct("day").alias("days")))


# ---- statistics -------------------------------------------------------------------

def topup_amount_describe(topups: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per channel."""
    return describe(topups.dropDuplicates(["topup_id"]), ["channel"], "amount")


def topup_amount_quantiles_approx(topups: DataFrame, probs: Sequence[float] = QUANTILE_PROBS,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of amounts per month (rank error within n/accuracy)."""
    per = (topups.dropDuplicates(["topup_id"])
           .groupBy(month_key("topup_at").alias("period"))
           .agg(F.percentile_approx(F.col("amount").cast("double"), list(probs), accuracy).alias("_q"),
                F.count(F.lit(1)).alias("n")))
    return per.select("period", F.posexplode("_q").alias("_i", "value"), "n") \
        .select("period", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
                "value", "n")


def favourite_topup_channel(topups: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Most frequent channel of each line's top-ups in [as_of - days, as_of)."""
    day = F.to_date("topup_at")
    recent = (topups.where((day >= date_lit(shift_day(as_of, -days))) & (day < date_lit(as_of))
                           & F.col("channel").isNotNull())
              .dropDuplicates(["topup_id"]))
    return favourite(recent, "subscriber_id", "channel", "uses", "topups")


def line_sample(snapshot: DataFrame, period: int, n: int, seed: int) -> DataFrame:
    """``n`` distinct lines of a month, chosen by a seeded hash of the id.

    Every line gets an independent pseudo-random rank from (id, seed); the
    ``n`` smallest ranks are kept, so the sample depends on the seed and the
    data only.
    """
    pop = snapshot.where(F.col("period") == period).select("subscriber_id").distinct()
    return (pop.withColumn("_r", F.xxhash64("subscriber_id", F.lit(seed)))
            .orderBy("_r", "subscriber_id").limit(n).select("subscriber_id"))


# ---- jobs -------------------------------------------------------------------------

def topups_ingest_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate, deduplicate and flag the top-up feed; write it by period."""
    out = clean_topups(Tables(spark, root).topups)
    return overwrite_partitions(out, table_path(spark, own_name("topups_clean", root), out_dir), ["period"])


def snapshot_ingest_job(spark: SparkSession, root: str, periods: Sequence[int] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Load the chosen periods (all by default); a rerun replaces only those periods."""
    out = clean_snapshot(Tables(spark, root).subscriber_snapshot, periods)
    written = None if periods is None else F.col("period").isin(list(periods))
    return overwrite_partitions(out, table_path(spark, own_name("subscriber_snapshot_clean", root), out_dir),
                                ["period"], written)


def voice_monthly_rollup_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = voice_monthly(Tables(spark, root).voice_daily)
    return overwrite_partitions(out, table_path(spark, own_name("voice_monthly", root), out_dir), ["period"])


def data_monthly_rollup_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = data_monthly(Tables(spark, root).data_daily)
    return overwrite_partitions(out, table_path(spark, own_name("data_monthly", root), out_dir), ["period"])


def topup_amount_describe_job(spark: SparkSession, root: str) -> DataFrame:
    return topup_amount_describe(Tables(spark, root).topups)


def topup_amount_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return topup_amount_quantiles_approx(Tables(spark, root).topups)


def favourite_topup_channel_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return favourite_topup_channel(Tables(spark, root).topups, as_of)


def line_sample_job(spark: SparkSession, root: str, period: int = 202401, n: int = 10,
                    seed: int = 13) -> DataFrame:
    return line_sample(Tables(spark, root).subscriber_snapshot, period, n, seed)


# ---- DuckDB check SQL ---------------------------------------------------------

TOPUPS_INGEST_SQL = """
SELECT DISTINCT *, CASE WHEN period <> year(topup_at) * 100 + month(topup_at) THEN 1 ELSE 0 END AS is_late
FROM topups
"""

SNAPSHOT_INGEST_SQL = """
SELECT DISTINCT period, subscriber_id,
  CASE WHEN trim(msisdn) = '' THEN NULL ELSE msisdn END, CASE WHEN trim(service) = '' THEN NULL ELSE service END,
  CASE WHEN trim(status) = '' THEN NULL ELSE status END, CASE WHEN trim(movement) = '' THEN NULL ELSE movement END,
  CASE WHEN trim(movement_type) = '' THEN NULL ELSE movement_type END, movement_day, activated_at, deactivated_at,
  CASE WHEN trim(origin_carrier) = '' THEN NULL ELSE origin_carrier END,
  CASE WHEN trim(destination_carrier) = '' THEN NULL ELSE destination_carrier END,
  customer_key, seller_key, plan_key, CASE WHEN trim(billing_cycle) = '' THEN NULL ELSE billing_cycle END,
  revenue, CASE WHEN trim(sim) = '' THEN NULL ELSE sim END, CASE WHEN trim(segment) = '' THEN NULL ELSE segment END
FROM subscriber_snapshot
"""

VOICE_MONTHLY_ROLLUP_SQL = """
SELECT subscriber_id, service, CAST(year(day) * 100 + month(day) AS INTEGER) AS period, direction,
  sum(calls), sum(duration), sum(normal_calls), sum(failed_calls), count(DISTINCT day)
FROM voice_daily GROUP BY 1, 2, 3, 4
"""

DATA_MONTHLY_ROLLUP_SQL = "SELECT subscriber_id, service, CAST(year(day) * 100 + month(day) AS INTEGER), " + \
    ", ".join(f"coalesce(sum({c}), 0)" for c in ["total_bytes", *NETWORK_COLUMNS]) + \
    ", count(DISTINCT day) FROM data_daily GROUP BY 1, 2, 3"

TOPUP_AMOUNT_DESCRIBE_SQL = """
WITH t AS (SELECT DISTINCT * FROM topups)
SELECT channel, count(*) AS n, avg(CAST(amount AS DOUBLE)), stddev_samp(CAST(amount AS DOUBLE)),
  min(CAST(amount AS DOUBLE)), quantile_cont(CAST(amount AS DOUBLE), 0.25),
  quantile_cont(CAST(amount AS DOUBLE), 0.5), quantile_cont(CAST(amount AS DOUBLE), 0.75),
  max(CAST(amount AS DOUBLE))
FROM t GROUP BY channel
"""

FAVOURITE_TOPUP_CHANNEL_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM topups WHERE channel IS NOT NULL
           AND CAST(topup_at AS DATE) >= DATE '{shift_day(DEFAULT_AS_OF, -90)}'
           AND CAST(topup_at AS DATE) < DATE '{DEFAULT_AS_OF}'),
c AS (SELECT subscriber_id, channel, count(*) AS uses FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY uses DESC, channel) rn,
             sum(uses) OVER (PARTITION BY subscriber_id) AS topups FROM c)
SELECT subscriber_id, channel, uses, topups FROM r WHERE rn = 1
"""
