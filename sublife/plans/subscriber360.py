"""The wide prepaid subscriber table, rebuilt in full on every run.

Each attribute block is reduced to one row per line before the joins (latest
or earliest row per history, trailing-window aggregates), so the table keeps
exactly one row per live prepaid line.  The write replaces the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import date_lit, days_between, period_of, shift_day, ts_lit
from ..ml.sampling import unit_hash
from ..operators.aggregates import favourite
from ..operators.joins import assemble, dimension_join
from ..operators.windows import latest
from ..session import table_path
from ..sources.sinks import refresh_table
from ..sources.tables import Tables, own_name
from .profiles import prepaid_commercial_profile
from .reports import unique_topups

DEFAULT_AS_OF = dt.date(2024, 1, 20)
#: Days of inactivity of a line that never had traffic.
NO_TRAFFIC_DAYS = 91
CONTROL_SHARE = 0.1


def rfm_family(segment) -> F.Column:
    """Family of a two-digit RFM code from its first digit."""
    first = F.substring(F.col(segment), 1, 1)
    return (F.when(first == "1", "NUEVO").when(first == "2", "RECURRENTE").when(first == "3", "OCASIONAL")
            .when(first == "4", "SIN INGRESO"))


def subscriber_360(t: Tables, as_of, seed: int = 13) -> DataFrame:
    """One row per live prepaid line of as_of's month with its attribute blocks."""
    m = period_of(as_of)
    d0 = ts_lit(as_of)
    rows = t.subscriber_snapshot.where((F.col("period") == m) & (F.col("service") == "Prepaid")
                                       & (F.col("movement") != "DESCONEXION"))
    base = latest(rows, "subscriber_id", ["movement_day", "activated_at", "customer_key", "msisdn"],
                  ["msisdn", "customer_key", "activated_at", "segment", "status", "plan_key"])
    ids = base.select("subscriber_id")
    data_last = (t.data_daily.where((F.col("total_bytes") > 0) & (F.col("day") < date_lit(as_of)))
                 .join(ids, "subscriber_id", "left_semi").groupBy("subscriber_id")
                 .agg(F.max("day").alias("_last_data")))
    voice_last = (t.voice_daily.where((F.col("calls") > 0) & (F.col("day") < date_lit(as_of)))
                  .join(ids, "subscriber_id", "left_semi").groupBy("subscriber_id")
                  .agg(F.max("day").alias("_last_voice")))
    tp = unique_topups(t.topups).where(F.col("topup_at") < d0).join(ids, "subscriber_id", "left_semi")
    in30 = F.col("topup_at") >= ts_lit(shift_day(as_of, -30))
    in90 = F.col("topup_at") >= ts_lit(shift_day(as_of, -90))
    spend = tp.groupBy("subscriber_id").agg(
        F.count_if(in30).alias("topups_30d"),
        F.coalesce(F.sum(F.when(in30, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("topup_sum_30d"),
        F.count_if(in90).alias("topups_90d"),
        F.coalesce(F.sum(F.when(in90, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("topup_sum_90d"),
        F.max("topup_at").alias("last_topup_at"))
    channel = favourite(tp.where(in90), "subscriber_id", "channel", "_uses", "_n").select(
        "subscriber_id", F.col("channel").alias("topup_channel"))
    bought = t.bundles.where(F.col("bought_at") < d0).join(ids, "subscriber_id", "left_semi")
    bundles30 = bought.where(F.col("bought_at") >= ts_lit(shift_day(as_of, -30))).groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("bundles_30d"), F.sum("price").cast("decimal(18,2)").alias("bundle_sum_30d"))
    live_bundle = latest(bought.where(F.col("expires_at") > d0), "subscriber_id", ["bought_at", "bundle_id"],
                         ["name", "expires_at"]).withColumnsRenamed({"name": "live_bundle",
                                                                      "expires_at": "live_bundle_expires_at"})
    scores = t.quality_scores.where(F.col("score_date") <= date_lit(as_of)).join(ids, "subscriber_id", "left_semi")
    first_q = latest(scores, "subscriber_id", ["score_date", F.col("prediction"), "probability", "seller_key"],
                     ["prediction", "probability"], earliest=True).withColumnsRenamed(
        {"prediction": "first_quality", "probability": "first_quality_probability"})
    last_q = latest(scores, "subscriber_id", ["score_date", "prediction", "probability", "seller_key"],
                    ["prediction"]).withColumnRenamed("prediction", "latest_quality")
    device = latest(t.line_records.where((F.col("kind") == "EQUIPO") & (F.col("period") <= m) & F.col("value").isNotNull()),
                    "subscriber_id", ["period", "value"], ["value"]).select("subscriber_id", F.upper("value").alias("device"))
    # Who sold the line, where it came from, and what it usually buys.
    trade = prepaid_commercial_profile(t.subscriber_snapshot, t.sellers, t.bundles, t.topups, as_of)
    j = assemble(base, [data_last, voice_last, spend, channel, bundles30, live_bundle, first_q, last_q, device, trade],
                 "subscriber_id")
    j = dimension_join(j, t.customers.select("customer_key", "city", "department"), "customer_key", "left")
    last_seen = F.greatest("_last_data", "_last_voice")
    zero = F.lit(0).cast("decimal(18,2)")
    return j.select(
        "subscriber_id", "msisdn", "customer_key", "status", "plan_key",
        days_between(d0, "activated_at").alias("tenure_days"),
        F.when(last_seen.isNull(), F.lit(NO_TRAFFIC_DAYS))
        .otherwise(F.datediff(date_lit(as_of), last_seen)).cast("int").alias("days_inactive"),
        "segment", rfm_family("segment").alias("segment_family"),
        F.upper(F.trim("city")).alias("city"), F.upper(F.trim("department")).alias("department"),
        F.coalesce("topups_30d", F.lit(0)).cast("long").alias("topups_30d"),
        F.coalesce("topup_sum_30d", zero).alias("topup_sum_30d"),
        F.coalesce("topups_90d", F.lit(0)).cast("long").alias("topups_90d"),
        F.coalesce("topup_sum_90d", zero).alias("topup_sum_90d"), "last_topup_at", "topup_channel",
        F.coalesce("bundles_30d", F.lit(0)).cast("long").alias("bundles_30d"),
        F.coalesce("bundle_sum_30d", zero).alias("bundle_sum_30d"), "live_bundle", "live_bundle_expires_at",
        "first_quality", "first_quality_probability", "latest_quality", "device",
        *(c for c in trade.columns if c != "subscriber_id"),
        F.when(unit_hash(["subscriber_id"], seed) < CONTROL_SHARE, "CONTROL").otherwise("TRATAMIENTO")
        .alias("treatment_group"),
        F.lit(as_of).cast("date").alias("as_of"))


def subscriber_360_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole wide table and return it as written."""
    return refresh_table(subscriber_360(Tables(spark, root), as_of), table_path(spark, own_name("subscriber_360", root), out_dir))
