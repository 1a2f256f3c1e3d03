"""Dealer scorecards, churn reports and acquisition-quality cohorts.

Reports aggregate first and join dimensions afterwards: the seller table is a
fixed-size dimension, and every per-line step is a keyed aggregate, so the
only shuffles are on subscriber_id or on the (small) report keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import (add_periods, date_lit, days_between, months_apart, period_end,
                                  period_start, shift_days)
from ..functions.numeric import safe_pct
from ..functions.text import clean_upper, standard_carrier
from ..operators.joins import dimension_join, interval_sums
from ..operators.windows import latest
from ..session import table_path
from ..sources.sinks import write_csv
from ..sources.tables import Tables, own_name
from .quality import latest_quality_score

DEFAULT_PERIOD = 202401
DEFAULT_COHORT = 202307
DEFAULT_DEALER = "DEALER 022 COMUNICACIONES S.A.S"
DEFAULT_PORTOUT_PERIOD = 202308


def move_order():
    """Within a day: activation, then stay, then disconnection."""
    return (F.when(F.col("movement") == "ACTIVACION", 0).when(F.col("movement") == "PERMANECE", 1)
            .when(F.col("movement") == "DESCONEXION", 2).otherwise(3))


def unique_topups(topups: DataFrame) -> DataFrame:
    """Top-ups with double loads removed (rows equal in topup_id are copies)."""
    return topups.dropDuplicates(["topup_id"])


def quality_at_day(quality: DataFrame, lines: DataFrame, day_col: str,
                   name: str = "quality") -> DataFrame:
    """Latest prediction of each (line, day) with score_date <= that line's day."""
    keys = lines.select("subscriber_id", day_col).distinct()
    scored = (quality.select("subscriber_id", "score_date", "prediction", "probability", "seller_key")
              .join(keys, "subscriber_id")
              .where(F.col("score_date") <= F.to_date(day_col)))
    return latest(scored, ["subscriber_id", day_col],
                  ["score_date", "prediction", "probability", "seller_key"],
                  ["prediction"]).withColumnRenamed("prediction", name)


# ---- dealers --------------------------------------------------------------------

def dealer_scorecard(snapshot: DataFrame, sellers: DataFrame, period: int,
                     service: str = "Prepaid") -> DataFrame:
    """Movement counts and churn percentages per dealer in one month, ranked."""
    rows = (snapshot.where((F.col("period") == period) & (F.col("service") == service)).distinct())
    rows = dimension_join(rows, sellers.select("seller_key", "dealer"), "seller_key", "inner")
    churn = F.col("movement") == "DESCONEXION"
    per = rows.groupBy("dealer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("movement") == "ACTIVACION").alias("gross"),
        F.count_if(F.col("movement") == "PERMANECE").alias("stays"),
        F.count_if(churn).alias("churn"),
        F.count_if(churn & (F.col("movement_type") == "CHURN PORTABILIDAD")).alias("port_out"),
        F.count_if(F.col("movement_type") == "CHURN INACTIVIDAD").alias("inactivity"))
    per = per.select("*", safe_pct("churn", "rows").alias("churn_pct"),
                     safe_pct("port_out", "rows").alias("port_out_pct"),
                     safe_pct("inactivity", "rows").alias("inactivity_pct"))
    # One row per dealer at this point: ranking the dealers is a small window.
    rank = F.row_number().over(Window.orderBy(F.desc("churn_pct"), F.asc("dealer")))
    return per.withColumn("churn_rank", rank.cast("int"))


def dealer_history(snapshot: DataFrame, sellers: DataFrame, period: int,
                   service: str = "Prepaid") -> DataFrame:
    """Lifetime gross and churn per dealer, and its share of this month's base."""
    rows = snapshot.where((F.col("service") == service) & (F.col("period") <= period)).distinct()
    rows = dimension_join(rows, sellers.select("seller_key", "dealer"), "seller_key", "inner")
    now = F.col("period") == period
    gross, churn = F.col("movement") == "ACTIVACION", F.col("movement") == "DESCONEXION"
    stays, port = F.col("movement") == "PERMANECE", F.col("movement_type") == "CHURN PORTABILIDAD"
    per = rows.groupBy("dealer").agg(
        F.count_if(gross).alias("gross"), F.count_if(churn).alias("churn"),
        F.count_if(port).alias("_port_life"),
        F.count_if(now).alias("_rows_now"), F.count_if(now & stays).alias("_stays_now"),
        F.count_if(now & churn).alias("_churn_now"), F.count_if(now & port).alias("_port_now"),
        F.count_if(now & gross).alias("_gross_now"))
    kinds = ["_rows_now", "_stays_now", "_churn_now", "_port_now", "_gross_now"]
    # One row per dealer here: the all-dealer totals are a window over that small table.
    everyone = Window.partitionBy()
    j = per.select("*", *[F.sum(k).over(everyone).alias(k + "_all") for k in kinds])
    return j.select(
        "dealer", "gross", "churn", safe_pct("churn", "gross").alias("churn_over_gross"),
        safe_pct("_port_life", "gross").alias("port_out_over_gross"),
        safe_pct("_rows_now", "_rows_now_all").alias("base_share"),
        safe_pct("_stays_now", "_stays_now_all").alias("stays_share"),
        safe_pct("_churn_now", "_churn_now_all").alias("churn_share"),
        safe_pct("_port_now", "_port_now_all").alias("port_out_share"),
        safe_pct("_gross_now", "_gross_now_all").alias("gross_share"))


def churn_tenure_breakdown(snapshot: DataFrame, period: int, service: str = "Prepaid") -> DataFrame:
    """Leavers by churn type and tenure band, with shares within each type."""
    tenure = F.datediff(F.to_date("deactivated_at"), F.to_date("activated_at"))
    band = (F.when(F.col("deactivated_at").isNull(), "SIN DATO").when(tenure < 30, "<30")
            .when(tenure <= 60, "30-60").when(tenure <= 90, "61-90").otherwise(">90"))
    leavers = (snapshot.where((F.col("period") == period) & (F.col("service") == service)
                              & (F.col("movement") == "DESCONEXION"))
               .select("subscriber_id", "movement_type", band.alias("band")).distinct())
    per = leavers.groupBy("movement_type", "band").agg(F.countDistinct("subscriber_id").alias("lines"))
    per_type = (leavers.groupBy("movement_type")
                .agg(F.countDistinct("subscriber_id").alias("_type_lines")))
    return (per.join(per_type, "movement_type")
            .select("movement_type", "band", "lines", safe_pct("lines", "_type_lines").alias("share")))


def last_activity(snapshot: DataFrame, data: DataFrame, voice: DataFrame, period: int,
                  months_after: int = 2) -> DataFrame:
    """Latest day with data or voice traffic for a month's prepaid activations."""
    lo, hi = date_lit(period_start(period)), date_lit(period_end(add_periods(period, months_after)))
    cohort = (snapshot.where((F.col("period") == period) & (F.col("service") == "Prepaid")
                             & (F.col("movement") == "ACTIVACION"))
              .select("subscriber_id").distinct())
    d = (data.where(F.col("day").between(lo, hi) & (F.col("total_bytes") > 0))
         .join(cohort, "subscriber_id", "left_semi")
         .groupBy("subscriber_id").agg(F.max("day").alias("last_data_day")))
    v = (voice.where(F.col("day").between(lo, hi) & (F.col("calls") > 0))
         .join(cohort, "subscriber_id", "left_semi")
         .groupBy("subscriber_id").agg(F.max("day").alias("last_voice_day")))
    return (cohort.join(d, "subscriber_id", "left").join(v, "subscriber_id", "left")
            .select("subscriber_id", "last_data_day", "last_voice_day",
                    F.greatest("last_data_day", "last_voice_day").alias("last_activity")))


def portout_profile(snapshot: DataFrame, topups: DataFrame, sellers: DataFrame,
                    quality: DataFrame, period: int) -> DataFrame:
    """Tenure, destination, lifetime top-ups, dealer, quality and prior segment per port-out."""
    rows = snapshot.where((F.col("period") == period) & (F.col("service") == "Prepaid")
                          & (F.col("movement_type") == "CHURN PORTABILIDAD"))
    outs = latest(rows, "subscriber_id",
                  [F.col("deactivated_at").isNull(), "deactivated_at", "activated_at",
                   "seller_key", "destination_carrier"],
                  ["deactivated_at", "activated_at", "seller_key", "destination_carrier"],
                  earliest=True)
    spend = (unique_topups(topups).select("subscriber_id", "topup_at", "amount")
             .join(outs.select("subscriber_id", "deactivated_at"), "subscriber_id")
             .where(F.col("topup_at") <= F.col("deactivated_at"))
             .groupBy("subscriber_id")
             .agg(F.count(F.lit(1)).alias("topups_n"), F.sum("amount").alias("topups_sum")))
    prev = latest(snapshot.where(F.col("period") == add_periods(period, -1)), "subscriber_id",
                  ["movement_day", "segment"], ["segment"]).withColumnRenamed("segment", "prev_segment")
    q = quality_at_day(quality, outs, "deactivated_at")
    out = (outs.join(spend, "subscriber_id", "left")
           .join(q.drop("deactivated_at"), "subscriber_id", "left")
           .join(prev, "subscriber_id", "left"))
    out = dimension_join(out, sellers.select("seller_key", "dealer"), "seller_key", "left")
    return out.select(
        "subscriber_id", days_between("deactivated_at", "activated_at").alias("tenure_days"),
        standard_carrier("destination_carrier").alias("destination"),
        F.coalesce("topups_n", F.lit(0)).cast("long").alias("topups_n"),
        F.coalesce("topups_sum", F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("topups_sum"),
        "dealer", "quality", "prev_segment")


def spend_before_exit(snapshot: DataFrame, topups: DataFrame, bundles: DataFrame,
                      quality: DataFrame, period: int,
                      churn_types: Sequence[str] = ("CHURN PORTABILIDAD",), days: int = 30) -> DataFrame:
    """Top-up and bundle spend in the ``days`` before each exit; non-spenders as 0."""
    leavers = (snapshot.where((F.col("period") == period) & (F.col("movement") == "DESCONEXION")
                              & F.col("movement_type").isin(list(churn_types))
                              & F.col("deactivated_at").isNotNull())
               .groupBy("subscriber_id", "deactivated_at")
               .agg(F.max(standard_carrier("destination_carrier")).alias("destination")))
    keys = leavers.select("subscriber_id", "deactivated_at")
    start = shift_days("deactivated_at", -days)
    # Events outside every window stay at the scan. Exits can be recorded months early or late.
    first, last = keys.agg(F.min("deactivated_at"), F.max("deactivated_at")).first()
    if first is not None:
        lo = first - dt.timedelta(days=days)
        topups = topups.where((F.col("topup_at") >= F.lit(lo)) & (F.col("topup_at") < F.lit(last)))
        bundles = bundles.where((F.col("bought_at") >= F.lit(lo)) & (F.col("bought_at") < F.lit(last)))
    window = {"w": (start, F.col("deactivated_at"))}
    one = F.lit(1)
    tp = interval_sums(keys, unique_topups(topups).withColumn("n", one), "subscriber_id", "topup_at", window, ["n", "amount"])
    bd = interval_sums(keys, bundles.withColumn("n", one), "subscriber_id", "bought_at", window, ["n", "price"])
    tp = tp.select(*keys.columns, F.nullif("w_n", F.lit(0)).alias("topups_n"), F.col("w_amount").alias("topups_sum"))
    bd = bd.select(*keys.columns, F.col("w_n").alias("bundles_n"), F.col("w_price").alias("bundles_sum"))
    q = quality_at_day(quality, keys, "deactivated_at")
    k = ["subscriber_id", "deactivated_at"]
    out = leavers.join(tp, k, "left").join(bd, k, "left").join(q, k, "left")
    zero = F.lit(0).cast("decimal(18,2)")
    return out.select(
        "subscriber_id", "deactivated_at", "destination", "quality",
        F.coalesce("topups_n", F.lit(0)).cast("long").alias("topups_n"),
        F.coalesce("topups_sum", zero).cast("decimal(18,2)").alias("topups_sum"),
        (F.col("topups_sum") / F.col("topups_n")).cast("decimal(22,6)").alias("topups_mean"),
        F.coalesce("bundles_n", F.lit(0)).cast("long").alias("bundles_n"),
        F.coalesce("bundles_sum", zero).cast("decimal(18,2)").alias("bundles_sum"))


def bad_portout_contacts(snapshot: DataFrame, quality: DataFrame, sellers: DataFrame,
                         customers: DataFrame, period: int, dealer: str) -> DataFrame:
    """One dealer's prepaid port-outs of a month whose latest quality was bad."""
    rows = snapshot.where((F.col("period") == period) & (F.col("service") == "Prepaid")
                          & (F.col("movement_type") == "CHURN PORTABILIDAD"))
    mine = dimension_join(rows, sellers.where(clean_upper("dealer") == dealer.strip().upper())
                          .select("seller_key"), "seller_key", "left_semi")
    bad = (latest_quality_score(quality, period_end(period))
           .where(F.col("prediction") == 1).select("subscriber_id"))
    lines = latest(mine.join(bad, "subscriber_id", "left_semi"), "subscriber_id",
                   ["deactivated_at", "msisdn", "customer_key"],
                   ["deactivated_at", "msisdn", "customer_key"])
    contacts = customers.select("customer_key", F.trim("name").alias("name"), "email", "national_id")
    return (lines.join(contacts, "customer_key", "left")
            .select("subscriber_id", "msisdn", "name", "email", "national_id", "deactivated_at"))


# ---- acquisition quality --------------------------------------------------------

def _cohort_scores(quality: DataFrame, period: int) -> DataFrame:
    """Latest score at the end of ``period`` among scores of that period."""
    return latest_quality_score(quality.where(F.col("period") == period), period_end(period))


def quality_drilldown(quality: DataFrame, sellers: DataFrame, period: int) -> DataFrame:
    """Volume share and bad rate of a month's scored lines per sales level."""
    levels = ["channel", "subchannel", "region", "dealer"]
    lines = dimension_join(_cohort_scores(quality, period).select("subscriber_id", "seller_key", "prediction"),
                           sellers.select("seller_key", *levels), "seller_key", "left")
    stacked = lines.select(
        "prediction",
        F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("value"))
                            for lv in levels])).alias("lv"))
    per = (stacked.groupBy(F.col("lv.level").alias("level"), F.col("lv.value").alias("value"))
           .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("prediction") == 1).alias("bad")))
    level_total = F.sum("lines").over(Window.partitionBy("level"))
    return per.select("level", "value", "lines", safe_pct(F.col("lines"), level_total).alias("volume_pct"),
                      "bad", safe_pct("bad", "lines").alias("bad_pct"))


def movements_by_quality(snapshot: DataFrame, quality: DataFrame, period: int) -> DataFrame:
    """Daily prepaid activations and port-outs of a month by latest quality."""
    rows = snapshot.where((F.col("period") == period) & (F.col("service") == "Prepaid"))
    events = (rows.where(F.col("movement") == "ACTIVACION").select(F.lit("GROSS").alias("kind"), "subscriber_id", "movement_day")
              .unionByName(rows.where(F.col("movement_type") == "CHURN PORTABILIDAD")
                           .select(F.lit("PORT_OUT").alias("kind"), "subscriber_id", "movement_day"))
              .distinct())
    q = latest_quality_score(quality, period_end(period)).select("subscriber_id", "prediction")
    label = (F.when(F.col("prediction") == 1, "BAD").when(F.col("prediction") == 0, "GOOD")
             .otherwise("SIN SCORE"))
    return (events.join(q, "subscriber_id", "left")
            .groupBy("kind", "movement_day", label.alias("quality"))
            .agg(F.countDistinct("subscriber_id").alias("lines")))


def _cell(pred: str, actual: str):
    p, a = F.col(pred), F.col(actual)
    return (F.when((p == 1) & (a == 1), "TP").when((p == 1) & (a == 0), "FP")
            .when((p == 0) & (a == 1), "FN").when((p == 0) & (a == 0), "TN"))


def quality_backtest(snapshot: DataFrame, quality: DataFrame, period: int) -> DataFrame:
    """Prediction against leaving one to three months after activation."""
    cohort = (snapshot.where((F.col("period") == period) & (F.col("service") == "Prepaid")
                             & (F.col("movement") == "ACTIVACION"))
              .select("subscriber_id").distinct())
    pred = latest_quality_score(quality, period_end(period)).select("subscriber_id", "prediction")
    exits = (snapshot.where((F.col("movement") == "DESCONEXION")
                            & F.col("period").between(add_periods(period, 1), add_periods(period, 3)))
             .groupBy("subscriber_id").agg(F.min(F.struct("period", "movement_type")).alias("_x")))
    return (cohort.join(pred, "subscriber_id").join(exits, "subscriber_id", "left")
            .select("subscriber_id", "prediction",
                    F.col("_x").isNotNull().cast("int").alias("has_left"),
                    F.col("_x.period").alias("exit_period"), F.col("_x.movement_type").alias("exit_type"))
            .withColumn("cell", _cell("prediction", "has_left")))


def status_transitions(snapshot: DataFrame, period: int, horizon: int) -> DataFrame:
    """Previous against latest status of an activation cohort up to ``horizon``."""
    cohort = snapshot.where((F.col("period") == period) & (F.col("movement") == "ACTIVACION")) \
        .select("subscriber_id").distinct()
    rows = (snapshot.where(F.col("period").between(period, horizon))
            .join(cohort, "subscriber_id", "left_semi")
            .select("subscriber_id", "period", "movement_day", "movement", "status", "movement_type")
            .distinct())
    w = Window.partitionBy("subscriber_id").orderBy(
        F.desc("period"), F.desc("movement_day"), move_order().desc(), F.desc("status"),
        F.desc("movement_type"))
    top2 = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    per = top2.groupBy("subscriber_id").agg(
        F.max(F.when(F.col("_rn") == 2, F.col("status"))).alias("previous_status"),
        F.max(F.when(F.col("_rn") == 1, F.col("status"))).alias("latest_status"),
        F.max(F.when(F.col("_rn") == 1, F.col("movement_type"))).alias("latest_movement_type"))
    return per.groupBy("previous_status", "latest_status", "latest_movement_type") \
        .agg(F.count(F.lit(1)).alias("lines"))


def cohort_evolution(snapshot: DataFrame, period: int, months: int = 5) -> DataFrame:
    """Movement counts of an activation cohort in each month from activation."""
    cohort = (snapshot.where((F.col("period") == period) & (F.col("movement") == "ACTIVACION"))
              .select("subscriber_id", F.col("movement_type").alias("gross_type")).distinct()
              .withColumn("month_offset", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))))
    moves = (snapshot.where(F.col("period").between(period, add_periods(period, months - 1)))
             .select("subscriber_id", months_apart("period", F.lit(period)).alias("month_offset"),
                     "movement").distinct())
    return (cohort.join(moves, ["subscriber_id", "month_offset"], "left")
            .groupBy("gross_type", F.col("month_offset").cast("int").alias("month_offset"),
                     F.coalesce("movement", F.lit("SIN REGISTRO")).alias("movement"))
            .agg(F.countDistinct("subscriber_id").alias("lines")))


def status_at_horizon(snapshot: DataFrame, quality: DataFrame, period: int, months: int = 4) -> DataFrame:
    """Last movement type and segment of a scored cohort ``months`` later."""
    cohort = _cohort_scores(quality, period).select("subscriber_id", "prediction")
    pref = (F.when(F.col("movement") == "DESCONEXION", 3).when(F.col("movement") == "ACTIVACION", 2)
            .when(F.col("movement") == "PERMANECE", 1).otherwise(0))
    rows = snapshot.where(F.col("period") <= add_periods(period, months)) \
        .join(cohort.select("subscriber_id"), "subscriber_id", "left_semi")
    last = latest(rows, "subscriber_id",
                  ["period", "movement_day", pref, "movement_type", "segment"],
                  ["movement_type", "segment"])
    return (cohort.join(last, "subscriber_id", "left")
            .groupBy("prediction",
                     F.coalesce("movement_type", F.lit("SIN REGISTRO")).alias("last_movement_type"),
                     "segment")
            .agg(F.count(F.lit(1)).alias("lines")))


# ---- jobs -----------------------------------------------------------------------

def dealer_scorecard_job(spark: SparkSession, root: str, period: int = DEFAULT_PERIOD,
                         service: str = "Prepaid") -> DataFrame:
    t = Tables(spark, root)
    return dealer_scorecard(t.subscriber_snapshot, t.sellers, period, service)


def dealer_history_job(spark: SparkSession, root: str, period: int = DEFAULT_PERIOD,
                       service: str = "Prepaid") -> DataFrame:
    t = Tables(spark, root)
    return dealer_history(t.subscriber_snapshot, t.sellers, period, service)


def churn_tenure_breakdown_job(spark: SparkSession, root: str, period: int = DEFAULT_PERIOD,
                               service: str = "Prepaid") -> DataFrame:
    return churn_tenure_breakdown(Tables(spark, root).subscriber_snapshot, period, service)


def last_activity_job(spark: SparkSession, root: str, period: int = DEFAULT_COHORT,
                      months_after: int = 2) -> DataFrame:
    t = Tables(spark, root)
    return last_activity(t.subscriber_snapshot, t.data_daily, t.voice_daily, period, months_after)


def portout_profile_job(spark: SparkSession, root: str, period: int = DEFAULT_PORTOUT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return portout_profile(t.subscriber_snapshot, t.topups, t.sellers, t.quality_scores, period)


def spend_before_exit_job(spark: SparkSession, root: str, period: int = DEFAULT_PORTOUT_PERIOD,
                          churn_types: Sequence[str] = ("CHURN PORTABILIDAD",),
                          days: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return spend_before_exit(t.subscriber_snapshot, t.topups, t.bundles, t.quality_scores,
                             period, churn_types, days)


def bad_portout_contacts_job(spark: SparkSession, root: str, period: int = DEFAULT_PORTOUT_PERIOD,
                             dealer: str = DEFAULT_DEALER, run_day=None,
                             out_dir: str | None = None) -> DataFrame:
    """Build the contact list and export it pipe-delimited into the run day's folder."""
    t = Tables(spark, root)
    out = bad_portout_contacts(t.subscriber_snapshot, t.quality_scores, t.sellers, t.customers,
                               period, dealer)
    day = (run_day or dt.date.today()).isoformat()
    write_csv(out, f"{table_path(spark, own_name('bad_portout_contacts', root), out_dir)}/run_day={day}", sep="|")
    return out


def quality_drilldown_job(spark: SparkSession, root: str, period: int = DEFAULT_COHORT) -> DataFrame:
    t = Tables(spark, root)
    return quality_drilldown(t.quality_scores, t.sellers, period)


def movements_by_quality_job(spark: SparkSession, root: str, period: int = DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return movements_by_quality(t.subscriber_snapshot, t.quality_scores, period)


def quality_backtest_job(spark: SparkSession, root: str, period: int = DEFAULT_COHORT) -> DataFrame:
    t = Tables(spark, root)
    return quality_backtest(t.subscriber_snapshot, t.quality_scores, period)


def status_transitions_job(spark: SparkSession, root: str, period: int = DEFAULT_COHORT,
                           horizon: int = add_periods(DEFAULT_COHORT, 4)) -> DataFrame:
    return status_transitions(Tables(spark, root).subscriber_snapshot, period, horizon)


def cohort_evolution_job(spark: SparkSession, root: str, period: int = DEFAULT_COHORT,
                         months: int = 5) -> DataFrame:
    return cohort_evolution(Tables(spark, root).subscriber_snapshot, period, months)


def status_at_horizon_job(spark: SparkSession, root: str, period: int = DEFAULT_COHORT,
                          months: int = 4) -> DataFrame:
    t = Tables(spark, root)
    return status_at_horizon(t.subscriber_snapshot, t.quality_scores, period, months)


# ---- DuckDB check SQL for the defaults above ------------------------------

def _carrier_sql(expr: str) -> str:
    from .porting import standard_carrier_sql
    return standard_carrier_sql(expr)


_P, _C = DEFAULT_PERIOD, DEFAULT_COHORT
_PO = DEFAULT_PORTOUT_PERIOD
_PEND, _CEND, _POEND = period_end(_P).isoformat(), period_end(_C).isoformat(), period_end(_PO).isoformat()

DEALER_SCORECARD_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM subscriber_snapshot WHERE period = {_P} AND service = 'Prepaid'),
d AS (
  SELECT s.dealer, count(*) AS rows,
         sum(CASE WHEN movement = 'ACTIVACION' THEN 1 ELSE 0 END) AS gross,
         sum(CASE WHEN movement = 'PERMANECE' THEN 1 ELSE 0 END) AS stays,
         sum(CASE WHEN movement = 'DESCONEXION' THEN 1 ELSE 0 END) AS churn,
         sum(CASE WHEN movement = 'DESCONEXION' AND movement_type = 'CHURN PORTABILIDAD' THEN 1 ELSE 0 END) AS port_out,
         sum(CASE WHEN movement_type = 'CHURN INACTIVIDAD' THEN 1 ELSE 0 END) AS inactivity
  FROM r JOIN sellers s USING (seller_key) GROUP BY s.dealer)
SELECT dealer, rows, gross, stays, churn, port_out, inactivity,
       100.0 * churn / rows AS churn_pct, 100.0 * port_out / rows AS port_out_pct,
       100.0 * inactivity / rows AS inactivity_pct,
       CAST(row_number() OVER (ORDER BY 100.0 * churn / rows DESC, dealer) AS INTEGER) AS churn_rank
FROM d
"""

DEALER_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM subscriber_snapshot WHERE service = 'Prepaid' AND period <= {_P}),
j AS (SELECT r.*, s.dealer FROM r JOIN sellers s USING (seller_key)),
d AS (
  SELECT dealer,
    sum(CASE WHEN movement = 'ACTIVACION' THEN 1 ELSE 0 END) AS gross,
    sum(CASE WHEN movement = 'DESCONEXION' THEN 1 ELSE 0 END) AS churn,
    sum(CASE WHEN movement_type = 'CHURN PORTABILIDAD' THEN 1 ELSE 0 END) AS pl,
    sum(CASE WHEN period = {_P} THEN 1 ELSE 0 END) AS rn,
    sum(CASE WHEN period = {_P} AND movement = 'PERMANECE' THEN 1 ELSE 0 END) AS sn,
    sum(CASE WHEN period = {_P} AND movement = 'DESCONEXION' THEN 1 ELSE 0 END) AS cn,
    sum(CASE WHEN period = {_P} AND movement_type = 'CHURN PORTABILIDAD' THEN 1 ELSE 0 END) AS pn,
    sum(CASE WHEN period = {_P} AND movement = 'ACTIVACION' THEN 1 ELSE 0 END) AS gn
  FROM j GROUP BY dealer),
t AS (SELECT sum(rn) trn, sum(sn) tsn, sum(cn) tcn, sum(pn) tpn, sum(gn) tgn FROM d)
SELECT dealer, gross, churn,
  coalesce(100.0 * churn / nullif(gross, 0), 0) AS churn_over_gross,
  coalesce(100.0 * pl / nullif(gross, 0), 0) AS port_out_over_gross,
  coalesce(100.0 * rn / nullif(trn, 0), 0), coalesce(100.0 * sn / nullif(tsn, 0), 0),
  coalesce(100.0 * cn / nullif(tcn, 0), 0), coalesce(100.0 * pn / nullif(tpn, 0), 0),
  coalesce(100.0 * gn / nullif(tgn, 0), 0)
FROM d, t
"""

CHURN_TENURE_BREAKDOWN_SQL = f"""
WITH l AS (
  SELECT DISTINCT subscriber_id, movement_type,
    CASE WHEN deactivated_at IS NULL THEN 'SIN DATO'
         WHEN date_diff('day', CAST(activated_at AS DATE), CAST(deactivated_at AS DATE)) < 30 THEN '<30'
         WHEN date_diff('day', CAST(activated_at AS DATE), CAST(deactivated_at AS DATE)) <= 60 THEN '30-60'
         WHEN date_diff('day', CAST(activated_at AS DATE), CAST(deactivated_at AS DATE)) <= 90 THEN '61-90'
         ELSE '>90' END AS band
  FROM subscriber_snapshot WHERE period = {_P} AND service = 'Prepaid' AND movement = 'DESCONEXION'),
g AS (SELECT movement_type, band, count(DISTINCT subscriber_id) AS lines FROM l GROUP BY 1, 2),
t AS (SELECT movement_type, count(DISTINCT subscriber_id) AS tl FROM l GROUP BY 1)
SELECT g.movement_type, band, lines, 100.0 * lines / tl AS share FROM g JOIN t USING (movement_type)
"""

LAST_ACTIVITY_SQL = f"""
WITH c AS (SELECT DISTINCT subscriber_id FROM subscriber_snapshot
           WHERE period = {_C} AND service = 'Prepaid' AND movement = 'ACTIVACION'),
d AS (SELECT subscriber_id, max(day) AS last_data_day FROM data_daily
      WHERE total_bytes > 0 AND day BETWEEN DATE '{period_start(_C)}' AND DATE '{period_end(add_periods(_C, 2))}'
      GROUP BY 1),
v AS (SELECT subscriber_id, max(day) AS last_voice_day FROM voice_daily
      WHERE calls > 0 AND day BETWEEN DATE '{period_start(_C)}' AND DATE '{period_end(add_periods(_C, 2))}'
      GROUP BY 1)
SELECT c.subscriber_id, last_data_day, last_voice_day,
  CASE WHEN last_data_day IS NULL THEN last_voice_day WHEN last_voice_day IS NULL THEN last_data_day
       ELSE greatest(last_data_day, last_voice_day) END
FROM c LEFT JOIN d USING (subscriber_id) LEFT JOIN v USING (subscriber_id)
"""

_QAT = """
q_{n} AS (
  SELECT subscriber_id, {day}, prediction AS quality FROM (
    SELECT k.subscriber_id, k.{day}, q.prediction,
      row_number() OVER (PARTITION BY k.subscriber_id, k.{day}
        ORDER BY q.score_date DESC, q.prediction DESC, q.probability DESC, q.seller_key DESC) rn
    FROM {keys} k JOIN quality_scores q ON q.subscriber_id = k.subscriber_id
     AND q.score_date <= CAST(k.{day} AS DATE)) WHERE rn = 1)"""

PORTOUT_PROFILE_SQL = f"""
WITH o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY deactivated_at NULLS LAST,
                                 activated_at, seller_key, destination_carrier) rn
    FROM subscriber_snapshot WHERE period = {_PO} AND service = 'Prepaid'
      AND movement_type = 'CHURN PORTABILIDAD') WHERE rn = 1),
tu AS (SELECT DISTINCT * FROM topups),
sp AS (SELECT o.subscriber_id, count(*) AS n, sum(t.amount) AS s FROM o JOIN tu t
         ON t.subscriber_id = o.subscriber_id AND t.topup_at <= o.deactivated_at GROUP BY 1),
pv AS (SELECT subscriber_id, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY movement_day DESC, segment DESC NULLS LAST) rn
    FROM subscriber_snapshot WHERE period = {add_periods(_PO, -1)}) WHERE rn = 1),
{_QAT.format(n='o', day='deactivated_at', keys='o')}
SELECT o.subscriber_id,
  date_diff('microsecond', o.activated_at, o.deactivated_at) / 86400000000.0 AS tenure_days,
  {_carrier_sql('o.destination_carrier')} AS destination,
  coalesce(sp.n, 0) AS topups_n, coalesce(sp.s, 0) AS topups_sum, se.dealer, q_o.quality,
  pv.segment AS prev_segment
FROM o LEFT JOIN sp USING (subscriber_id) LEFT JOIN sellers se ON se.seller_key = o.seller_key
LEFT JOIN q_o ON q_o.subscriber_id = o.subscriber_id LEFT JOIN pv ON pv.subscriber_id = o.subscriber_id
"""

SPEND_BEFORE_EXIT_SQL = f"""
WITH l AS (
  SELECT subscriber_id, deactivated_at, max({_carrier_sql('destination_carrier')}) AS destination
  FROM subscriber_snapshot WHERE period = {_PO} AND movement = 'DESCONEXION'
    AND movement_type IN ('CHURN PORTABILIDAD') AND deactivated_at IS NOT NULL GROUP BY 1, 2),
tu AS (SELECT DISTINCT * FROM topups),
tp AS (SELECT l.subscriber_id, l.deactivated_at, count(*) n, sum(amount) s FROM l JOIN tu t
        ON t.subscriber_id = l.subscriber_id AND t.topup_at >= l.deactivated_at - INTERVAL 30 DAY
       AND t.topup_at < l.deactivated_at GROUP BY 1, 2),
bd AS (SELECT l.subscriber_id, l.deactivated_at, count(*) n, sum(price) s FROM l JOIN bundles b
        ON b.subscriber_id = l.subscriber_id AND b.bought_at >= l.deactivated_at - INTERVAL 30 DAY
       AND b.bought_at < l.deactivated_at GROUP BY 1, 2),
{_QAT.format(n='l', day='deactivated_at', keys='l')}
SELECT l.subscriber_id, l.deactivated_at, l.destination, q_l.quality,
  coalesce(tp.n, 0), coalesce(tp.s, 0), tp.s / tp.n, coalesce(bd.n, 0), coalesce(bd.s, 0)
FROM l LEFT JOIN tp USING (subscriber_id, deactivated_at) LEFT JOIN bd USING (subscriber_id, deactivated_at)
LEFT JOIN q_l USING (subscriber_id, deactivated_at)
"""

_LATEST_AT = """
lq_{n} AS (
  SELECT subscriber_id, prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY subscriber_id
      ORDER BY score_date DESC, prediction DESC, probability DESC, seller_key DESC) rn
    FROM quality_scores WHERE score_date <= DATE '{day}' {extra}) WHERE rn = 1)"""

BAD_PORTOUT_CONTACTS_SQL = f"""
WITH {_LATEST_AT.format(n='m', day=_POEND, extra='')},
r AS (
  SELECT x.* FROM subscriber_snapshot x JOIN sellers s USING (seller_key)
  WHERE x.period = {_PO} AND x.service = 'Prepaid' AND x.movement_type = 'CHURN PORTABILIDAD'
    AND upper(trim(s.dealer)) = '{DEFAULT_DEALER}'
    AND x.subscriber_id IN (SELECT subscriber_id FROM lq_m WHERE prediction = 1)),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id
          ORDER BY deactivated_at DESC NULLS LAST, msisdn DESC, customer_key DESC) rn FROM r) WHERE rn = 1)
SELECT o.subscriber_id, o.msisdn, trim(c.name), c.email, c.national_id, o.deactivated_at
FROM one o LEFT JOIN customers c ON c.customer_key = o.customer_key
"""

QUALITY_DRILLDOWN_SQL = f"""
WITH {_LATEST_AT.format(n='c', day=_CEND, extra=f'AND period = {_C}')},
lines AS (
  SELECT q.subscriber_id, q.prediction, x.seller_key FROM (
    SELECT *, row_number() OVER (PARTITION BY subscriber_id
      ORDER BY score_date DESC, prediction DESC, probability DESC, seller_key DESC) rn
    FROM quality_scores WHERE score_date <= DATE '{_CEND}' AND period = {_C}) x
  JOIN lq_c q ON q.subscriber_id = x.subscriber_id WHERE x.rn = 1),
j AS (SELECT l.prediction, s.channel, s.subchannel, s.region, s.dealer FROM lines l
      LEFT JOIN sellers s ON s.seller_key = l.seller_key),
st AS (
  SELECT 'channel' AS level, channel AS value, prediction FROM j UNION ALL
  SELECT 'subchannel', subchannel, prediction FROM j UNION ALL
  SELECT 'region', region, prediction FROM j UNION ALL
  SELECT 'dealer', dealer, prediction FROM j),
g AS (SELECT level, value, count(*) AS lines, sum(CASE WHEN prediction = 1 THEN 1 ELSE 0 END) AS bad
      FROM st GROUP BY 1, 2)
SELECT level, value, lines, 100.0 * lines / sum(lines) OVER (PARTITION BY level), bad, 100.0 * bad / lines FROM g
"""

MOVEMENTS_BY_QUALITY_SQL = f"""
WITH {_LATEST_AT.format(n='m', day=_PEND, extra='')},
ev AS (
  SELECT DISTINCT 'GROSS' AS kind, subscriber_id, movement_day FROM subscriber_snapshot
  WHERE period = {_P} AND service = 'Prepaid' AND movement = 'ACTIVACION'
  UNION
  SELECT DISTINCT 'PORT_OUT', subscriber_id, movement_day FROM subscriber_snapshot
  WHERE period = {_P} AND service = 'Prepaid' AND movement_type = 'CHURN PORTABILIDAD')
SELECT kind, movement_day,
  CASE WHEN q.prediction = 1 THEN 'BAD' WHEN q.prediction = 0 THEN 'GOOD' ELSE 'SIN SCORE' END AS quality,
  count(DISTINCT ev.subscriber_id) AS lines
FROM ev LEFT JOIN lq_m q USING (subscriber_id) GROUP BY 1, 2, 3
"""

QUALITY_BACKTEST_SQL = f"""
WITH {_LATEST_AT.format(n='c', day=_CEND, extra='')},
c AS (SELECT DISTINCT subscriber_id FROM subscriber_snapshot
      WHERE period = {_C} AND service = 'Prepaid' AND movement = 'ACTIVACION'),
x AS (SELECT subscriber_id, period, movement_type FROM (
        SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY period, movement_type) rn
        FROM subscriber_snapshot WHERE movement = 'DESCONEXION'
          AND period BETWEEN {add_periods(_C, 1)} AND {add_periods(_C, 3)}) WHERE rn = 1)
SELECT c.subscriber_id, q.prediction, CASE WHEN x.subscriber_id IS NULL THEN 0 ELSE 1 END AS has_left,
  x.period, x.movement_type,
  CASE WHEN q.prediction = 1 AND x.subscriber_id IS NOT NULL THEN 'TP'
       WHEN q.prediction = 1 THEN 'FP' WHEN x.subscriber_id IS NOT NULL THEN 'FN' ELSE 'TN' END
FROM c JOIN lq_c q USING (subscriber_id) LEFT JOIN x USING (subscriber_id)
"""

_MOVE_ORDER_SQL = ("CASE movement WHEN 'ACTIVACION' THEN 0 WHEN 'PERMANECE' THEN 1 "
                   "WHEN 'DESCONEXION' THEN 2 ELSE 3 END")
STATUS_TRANSITIONS_SQL = f"""
WITH c AS (SELECT DISTINCT subscriber_id FROM subscriber_snapshot WHERE period = {_C} AND movement = 'ACTIVACION'),
r AS (SELECT DISTINCT subscriber_id, period, movement_day, movement, status, movement_type
      FROM subscriber_snapshot WHERE period BETWEEN {_C} AND {add_periods(_C, 4)}
        AND subscriber_id IN (SELECT subscriber_id FROM c)),
o AS (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY period DESC, movement_day DESC,
        {_MOVE_ORDER_SQL} DESC, status DESC, movement_type DESC) rn FROM r),
p AS (SELECT subscriber_id, max(CASE WHEN rn = 2 THEN status END) ps, max(CASE WHEN rn = 1 THEN status END) ls,
        max(CASE WHEN rn = 1 THEN movement_type END) lt FROM o GROUP BY 1)
SELECT ps, ls, lt, count(*) FROM p GROUP BY 1, 2, 3
"""

COHORT_EVOLUTION_SQL = f"""
WITH c AS (SELECT DISTINCT subscriber_id, movement_type AS gross_type FROM subscriber_snapshot
           WHERE period = {_C} AND movement = 'ACTIVACION'),
k AS (SELECT CAST(i AS INTEGER) AS k FROM range(0, 5) t(i)),
m AS (SELECT DISTINCT subscriber_id,
        CAST((period // 100) * 12 + period % 100 - ({_C} // 100) * 12 - {_C} % 100 AS INTEGER) AS k, movement
      FROM subscriber_snapshot WHERE period BETWEEN {_C} AND {add_periods(_C, 4)})
SELECT c.gross_type, k.k, coalesce(m.movement, 'SIN REGISTRO') AS movement, count(DISTINCT c.subscriber_id)
FROM c CROSS JOIN k LEFT JOIN m ON m.subscriber_id = c.subscriber_id AND m.k = k.k
GROUP BY 1, 2, 3
"""

STATUS_AT_HORIZON_SQL = f"""
WITH {_LATEST_AT.format(n='c', day=_CEND, extra=f'AND period = {_C}')},
l AS (SELECT subscriber_id, movement_type, segment FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY period DESC, movement_day DESC,
     CASE movement WHEN 'DESCONEXION' THEN 3 WHEN 'ACTIVACION' THEN 2 WHEN 'PERMANECE' THEN 1 ELSE 0 END DESC,
     movement_type DESC, segment DESC NULLS LAST) rn
  FROM subscriber_snapshot WHERE period <= {add_periods(_C, 4)}) WHERE rn = 1)
SELECT c.prediction, coalesce(l.movement_type, 'SIN REGISTRO'), l.segment, count(*)
FROM lq_c c LEFT JOIN l USING (subscriber_id) GROUP BY 1, 2, 3
"""


# ---- churn geography and user types ------------------------------------------------

def churn_geography(snapshot: DataFrame, data: DataFrame, customers: DataFrame, period: int,
                    weeks: int = 8) -> DataFrame:
    """Weekly data traffic of a month's prepaid leavers by department and town.

    Traffic is the leavers' data_daily bytes over the ``weeks`` weeks before
    the end of the month, summed per ISO week; location is the customer's
    department and city (trimmed, upper case).
    """
    leavers = (snapshot.where((F.col("period") == period) & (F.col("service") == "Prepaid")
                              & (F.col("movement") == "DESCONEXION"))
               .groupBy("subscriber_id")
               .agg(F.max("customer_key").alias("customer_key"),
                    F.max((F.col("movement_type") == "CHURN PORTABILIDAD").cast("int")).alias("_port"),
                    F.max(days_between("deactivated_at", "activated_at")).alias("_tenure")))
    end = period_end(period)
    lo = date_lit(dt.date.fromordinal(end.toordinal() - 7 * weeks + 1))
    traffic = (data.where(F.col("day").between(lo, date_lit(end)))
               .join(leavers.select("subscriber_id"), "subscriber_id", "left_semi")
               .groupBy("subscriber_id", F.year(F.date_trunc("week", "day")).alias("year"),
                        F.weekofyear("day").alias("week"))
               .agg(F.sum("total_bytes").alias("_bytes")))
    j = dimension_join(leavers, customers.select("customer_key", F.upper(F.trim("department")).alias("department"),
                                                 F.upper(F.trim("city")).alias("town")), "customer_key", "left")
    j = j.join(traffic, "subscriber_id", "inner")
    return j.groupBy("year", "week", "department", "town").agg(
        F.countDistinct("subscriber_id").alias("lines"),
        (F.sum("_bytes") / 1048576).alias("mb"),
        F.sum("_port").alias("port_out_lines"),
        F.avg("_tenure").alias("mean_tenure_days"))


def classify_users(usage: DataFrame) -> DataFrame:
    """User type from identity class, usage and free-wallet balance (first rule wins).

    FAKE: false identity and MB or outgoing minutes at most 1; NO_TRAFFIC:
    normal identity and both at most 1; FRAUD: both above 1 and free wallet
    above 20; otherwise NORMAL.
    """
    mb = F.coalesce(F.col("total_bytes"), F.lit(0)) / 1048576
    mins = F.coalesce(F.col("minutes_out"), F.lit(0.0))
    wallet = F.coalesce(F.col("free_wallet"), F.lit(0.0))
    false_id = F.col("id_class") == "FALSA"
    kind = (F.when(false_id & ((mb <= 1) | (mins <= 1)), "FAKE")
            .when(~false_id & (mb <= 1) & (mins <= 1), "NO_TRAFFIC")
            .when((mb > 1) & (mins > 1) & (wallet > 20), "FRAUD")
            .otherwise("NORMAL"))
    return usage.select("subscriber_id", "id_class", mb.alias("mb"), mins.alias("minutes_out"),
                        wallet.alias("free_wallet"), kind.alias("user_type"))


def churn_geography_job(spark: SparkSession, root: str, period: int = DEFAULT_PORTOUT_PERIOD,
                        weeks: int = 8) -> DataFrame:
    t = Tables(spark, root)
    return churn_geography(t.subscriber_snapshot, t.data_daily, t.customers, period, weeks)


def movement_breakdown(snapshot: DataFrame, sellers: DataFrame, period: int, dimension: str = "channel",
                       service: str = "Prepaid") -> DataFrame:
    """Lines per (movement_type, value of a dimension) in a month, with shares within the type.

    ``dimension`` is one of channel, region (of the seller), origin or
    destination (standard carrier names), activation_day or deactivation_day.
    """
    rows = snapshot.where((F.col("period") == period) & (F.col("service") == service))
    if dimension in ("channel", "region"):
        rows = dimension_join(rows, sellers.select("seller_key", dimension), "seller_key", "left")
        value = F.col(dimension)
    elif dimension == "origin":
        value = standard_carrier("origin_carrier")
    elif dimension == "destination":
        value = standard_carrier("destination_carrier")
    elif dimension == "activation_day":
        value = F.to_date("activated_at").cast("string")
    elif dimension == "deactivation_day":
        value = F.to_date("deactivated_at").cast("string")
    else:
        raise ValueError(f"unknown dimension {dimension}")
    per = (rows.select("subscriber_id", "movement_type", value.alias("value")).distinct()
           .groupBy("movement_type", "value").agg(F.countDistinct("subscriber_id").alias("lines")))
    total = F.sum("lines").over(Window.partitionBy("movement_type"))
    return per.select("movement_type", F.lit(dimension).alias("dimension"), "value", "lines",
                      safe_pct(F.col("lines"), total).alias("share"))


def movement_breakdown_job(spark: SparkSession, root: str, period: int = DEFAULT_PERIOD,
                           dimension: str = "channel", service: str = "Prepaid") -> DataFrame:
    t = Tables(spark, root)
    return movement_breakdown(t.subscriber_snapshot, t.sellers, period, dimension, service)


MOVEMENT_BREAKDOWN_SQL = f"""
WITH r AS (SELECT DISTINCT x.subscriber_id, x.movement_type, s.channel AS value
           FROM subscriber_snapshot x LEFT JOIN sellers s ON s.seller_key = x.seller_key
           WHERE x.period = {DEFAULT_PERIOD} AND x.service = 'Prepaid'),
g AS (SELECT movement_type, value, count(DISTINCT subscriber_id) AS lines FROM r GROUP BY 1, 2)
SELECT movement_type, 'channel', value, lines, 100.0 * lines / sum(lines) OVER (PARTITION BY movement_type) FROM g
"""
