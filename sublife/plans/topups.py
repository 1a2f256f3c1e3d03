"""Top-up propensity: cycle lines, usage, bundle expiry, labels and features.

The daily question is "which good-quality prepaid lines finish a five-day
top-up cycle today?".  A line's cycle ends on day D when its last top-up on or
before D was exactly 5, 10, ... days earlier.  Every block below is computed
from data dated before D only (the label looks at D+1..D+5 on purpose).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import (date_lit, days_between, month_key, period_of,
                                  shift_day, ts_lit)
from ..functions.numeric import BYTES_PER_MB
from ..operators.windows import latest
from ..session import checkpoint_dir
from ..sources.tables import Tables, own_name
from .quality import ACTIVE_MOVES, DEFAULT_AS_OF, eligible_prepaid_base

CYCLE_DAYS = 5


def _topup_window(topups: DataFrame, first_day, last_day) -> DataFrame:
    """Top-ups made on a day in [first_day, last_day], whenever they were loaded."""
    out = topups.where(F.col("topup_at") < ts_lit(shift_day(last_day, 1)))
    return out if first_day is None else out.where(F.col("topup_at") >= ts_lit(first_day))


def topup_cycle_lines(snapshot: DataFrame, quality: DataFrame, topups: DataFrame, as_of,
                      max_cycles: int | None = 6, length: int = CYCLE_DAYS) -> DataFrame:
    """Eligible lines whose last top-up (date <= as_of) was k*length days ago.

    Kept when n = days since that top-up is a multiple of ``length`` with
    length <= n <= length*(max_cycles+1); cycle = n/length - 1.  With
    ``max_cycles=None`` every multiple is kept.  Only the last
    length*(max_cycles+1) days of top-ups are read: an older last top-up
    can never qualify.
    """
    base = eligible_prepaid_base(snapshot, quality, as_of)
    horizon = None if max_cycles is None else shift_day(as_of, -length * (max_cycles + 1))
    recent = _topup_window(topups, horizon, as_of)
    last = latest(recent, "subscriber_id", ["topup_at", "topup_id"], ["topup_at", "amount"])
    n = F.datediff(date_lit(as_of), F.to_date("last_topup_at"))
    keep = (n % length == 0) & (n >= length)
    if max_cycles is not None:
        keep = keep & (n <= length * (max_cycles + 1))
    return (last.withColumnsRenamed({"topup_at": "last_topup_at", "amount": "last_amount"})
            .join(base, "subscriber_id")
            .where(keep)
            .select("subscriber_id", date_lit(as_of).alias("score_date"), "last_topup_at",
                    "last_amount", (n / length - 1).cast("int").alias("cycle"),
                    F.col("is_new").cast("int").alias("is_new"),
                    date_lit(shift_day(as_of, -length)).alias("cycle_start")))


def recent_usage(base: DataFrame, voice: DataFrame, data: DataFrame, as_of,
                 days: int = 5) -> DataFrame:
    """Outgoing calls and data use over [as_of - days, as_of - 1] per base line."""
    lo, hi = date_lit(shift_day(as_of, -days)), date_lit(shift_day(as_of, -1))
    ids = base.select("subscriber_id")
    v = (voice.where((F.col("service") == "Prepaid") & (F.col("direction") == "SALIENTE")
                     & F.col("day").between(lo, hi))
         .join(ids, "subscriber_id", "left_semi")
         .groupBy("subscriber_id")
         .agg(F.sum("calls").alias("calls"), F.sum("duration").alias("call_duration"),
              F.countDistinct("day").alias("call_days")))
    d = (data.where((F.col("service") == "Prepaid") & F.col("day").between(lo, hi))
         .join(ids, "subscriber_id", "left_semi")
         .groupBy("subscriber_id")
         .agg(F.round(F.sum("total_bytes").cast("decimal(38,0)") / BYTES_PER_MB, 0)
              .cast("long").alias("mb"),
              F.countDistinct("day").alias("data_days")))
    return (ids.join(v, "subscriber_id", "left").join(d, "subscriber_id", "left")
            .select("subscriber_id",
                    F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
                    F.coalesce("call_duration", F.lit(0.0)).alias("call_duration"),
                    F.coalesce("call_days", F.lit(0)).cast("long").alias("call_days"),
                    F.coalesce("mb", F.lit(0)).cast("long").alias("mb"),
                    F.coalesce("data_days", F.lit(0)).cast("long").alias("data_days")))


def bundle_expiry(base: DataFrame, bundles: DataFrame, products: DataFrame, as_of,
                  lag_days: int = 5, default_duration: int = 3) -> DataFrame:
    """Last catalogued prepaid bundle bought by as_of - lag_days, and its expiry."""
    catalog = (products.where(F.col("kind") == "BUNDLE")
               .groupBy("name").agg(F.max("duration_days").alias("duration_days")))
    bought = (bundles.where((F.col("service") == "Prepaid")
                            & (F.to_date("bought_at") <= date_lit(shift_day(as_of, -lag_days))))
              .join(base.select("subscriber_id"), "subscriber_id", "left_semi")
              .join(catalog, "name"))
    last = latest(bought, "subscriber_id", ["bought_at", "bundle_id"],
                  ["name", "bought_at", "duration_days"])
    dur = F.coalesce("duration_days", F.lit(default_duration)).cast("int")
    exp = F.timestamp_add("DAY", dur, F.col("bought_at"))
    return last.select(
        "subscriber_id", F.col("name").alias("bundle_name"), "bought_at",
        dur.alias("duration_days"), exp.alias("expires_at"),
        F.round(days_between(ts_lit(as_of), exp), 0).cast("int").alias("days_expired"))


def topup_label(cycle: DataFrame, topups: DataFrame, as_of, horizon: int = 5) -> DataFrame:
    """label = 1 when the line tops up on a day in [as_of+1, as_of+horizon]."""
    future = (_topup_window(topups, shift_day(as_of, 1), shift_day(as_of, horizon))
              .select("subscriber_id").distinct().withColumn("_hit", F.lit(1)))
    return (cycle.select("subscriber_id").join(future, "subscriber_id", "left")
            .select("subscriber_id", date_lit(as_of).alias("score_date"),
                    F.coalesce("_hit", F.lit(0)).cast("int").alias("label")))


def time_to_next_topup(cycle: DataFrame, topups: DataFrame, as_of) -> DataFrame:
    """Next top-up at or after as_of + 1 day 00:00, its amount and whole days to it."""
    start = ts_lit(shift_day(as_of, 1))
    later = topups.where(F.col("topup_at") >= start)
    nxt = latest(later.join(cycle.select("subscriber_id"), "subscriber_id", "left_semi"),
                 "subscriber_id", ["topup_at", "topup_id"], ["topup_at", "amount"],
                 earliest=True)
    return (cycle.select("subscriber_id").join(nxt, "subscriber_id", "left")
            .select("subscriber_id", date_lit(as_of).alias("score_date"),
                    F.col("topup_at").alias("next_topup_at"),
                    F.col("amount").alias("next_amount"),
                    F.floor(days_between("topup_at", ts_lit(as_of))).cast("int").alias("days_to_next"),
                    F.col("topup_at").isNotNull().cast("int").alias("returned")))


FEATURES = ["last_amount", "is_new", "cycle", "calls", "call_duration", "call_days", "mb",
            "data_days", "days_expired"]


def topup_features_for_day(t: Tables, as_of, labelled: bool) -> DataFrame:
    """The nine features (and optional label) for one scoring day."""
    cycle = topup_cycle_lines(t.subscriber_snapshot, t.quality_scores, t.topups, as_of)
    usage = recent_usage(cycle, t.voice_daily, t.data_daily, as_of)
    expiry = bundle_expiry(cycle, t.bundles, t.products, as_of).select("subscriber_id", "days_expired")
    out = (cycle.join(usage, "subscriber_id", "left").join(expiry, "subscriber_id", "left")
           .withColumn("days_expired", F.coalesce("days_expired", F.lit(0)).cast("int")))
    if labelled:
        lab = topup_label(cycle, t.topups, as_of).select("subscriber_id", "label")
        out = out.join(lab, "subscriber_id", "left")
    else:
        out = out.withColumn("label", F.lit(None).cast("int"))
    return out.select("subscriber_id", "score_date", *FEATURES, "label")


def _tag_dates(df: DataFrame, dates: Sequence, day: F.Column, lo: int | None, hi: int | None) -> DataFrame:
    """Each row once per as-of date D with ``day`` in [D + lo, D + hi] (None: unbounded).

    The dates are a literal array (a parameter list), so tagging is a narrow
    explode, not a join; a row matches at most the dates whose window holds it.
    """
    arr = F.array(*[date_lit(d) for d in dates])

    def hit(d):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (day >= F.date_add(d, lo))
        if hi is not None:
            cond = cond & (day <= F.date_add(d, hi))
        return cond
    return df.withColumn("score_date", F.explode(F.filter(arr, hit)))


def topup_feature_table(t: Tables, as_of_dates: Sequence, labelled: bool = True,
                        max_cycles: int = 6, length: int = CYCLE_DAYS) -> DataFrame:
    """Feature sets of several scoring dates in one pass, the date being a column.

    Every event is tagged with the dates whose window holds it and each block
    aggregates per (subscriber_id, score_date); the result equals the union of
    ``topup_features_for_day`` over the dates.
    """
    dates = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in as_of_dates})
    keys = ["subscriber_id", "score_date"]
    periods = sorted({period_of(d) for d in dates})
    snap = t.subscriber_snapshot.where(F.col("period").isin(periods) & (F.col("service") == "Prepaid")
                                       & F.col("movement").isin(ACTIVE_MOVES) & (F.col("status") == "Active"))
    base = (snap.withColumn("score_date", F.explode(F.filter(
                F.array(*[date_lit(d) for d in dates]), lambda d: month_key(d) == F.col("period"))))
            .groupBy(*keys).agg(F.max((F.col("movement") == "ACTIVACION").cast("int")).alias("is_new")))
    scores = _tag_dates(t.quality_scores.where(F.col("score_date") <= date_lit(max(dates))).withColumnRenamed(
        "score_date", "_scored"), dates, F.col("_scored"), None, 0)
    good = (latest(scores, keys, ["_scored", "prediction"], ["prediction"])
            .where(F.col("prediction") == 0).select(*keys))
    span = length * (max_cycles + 1)
    first, last_date = dates[0], dates[-1]
    tp = _topup_window(t.topups, shift_day(first, -span), last_date)
    recent = _tag_dates(tp, dates, F.to_date("topup_at"), None, None).where(
        F.to_date("topup_at").between(F.date_sub("score_date", span), F.col("score_date")))
    last = latest(recent, keys, ["topup_at", "topup_id"], ["topup_at", "amount"])
    n = F.datediff("score_date", F.to_date("topup_at"))
    cycle = (last.join(base, keys).join(good, keys, "left_semi")
             .where((n % length == 0) & (n >= length) & (n <= span))
             .select(*keys, F.col("amount").alias("last_amount"), (n / length - 1).cast("int").alias("cycle"),
                     F.col("is_new").cast("int").alias("is_new")))
    # Computed once; every block below refers to these lines.
    checkpoint_dir(t.spark)
    cycle = cycle.checkpoint()
    ids = cycle.select(*keys)
    recent_days = F.col("day").between(date_lit(shift_day(first, -5)), date_lit(shift_day(last_date, -1)))
    v = (_tag_dates(t.voice_daily.where((F.col("service") == "Prepaid") & (F.col("direction") == "SALIENTE") & recent_days),
                    dates, F.col("day"), -5, -1)
         .join(ids, keys, "left_semi").groupBy(*keys)
         .agg(F.sum("calls").alias("calls"), F.sum("duration").alias("call_duration"),
              F.countDistinct("day").alias("call_days")))
    d = (_tag_dates(t.data_daily.where((F.col("service") == "Prepaid") & recent_days), dates, F.col("day"), -5, -1)
         .join(ids, keys, "left_semi").groupBy(*keys)
         .agg(F.round(F.sum("total_bytes").cast("decimal(38,0)") / BYTES_PER_MB, 0).cast("long").alias("mb"),
              F.countDistinct("day").alias("data_days")))
    catalog = (t.products.where(F.col("kind") == "BUNDLE")
               .groupBy("name").agg(F.max("duration_days").alias("duration_days")))
    bought = _tag_dates(t.bundles.where(F.col("service") == "Prepaid").join(catalog, "name"),
                        dates, F.to_date("bought_at"), None, None).where(
        F.to_date("bought_at") <= F.date_sub("score_date", 5)).join(ids, keys, "left_semi")
    lastb = latest(bought, keys, ["bought_at", "bundle_id"], ["bought_at", "duration_days"])
    exp = F.timestamp_add("DAY", F.coalesce("duration_days", F.lit(3)), F.col("bought_at"))
    expiry = lastb.select(*keys, F.round(days_between(F.col("score_date").cast("timestamp_ntz"), exp), 0)
                          .cast("int").alias("days_expired"))
    out = (cycle.join(v, keys, "left").join(d, keys, "left").join(expiry, keys, "left")
           .select(*keys, "last_amount", "is_new", "cycle",
                   F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
                   F.coalesce("call_duration", F.lit(0.0)).alias("call_duration"),
                   F.coalesce("call_days", F.lit(0)).cast("long").alias("call_days"),
                   F.coalesce("mb", F.lit(0)).cast("long").alias("mb"),
                   F.coalesce("data_days", F.lit(0)).cast("long").alias("data_days"),
                   F.coalesce("days_expired", F.lit(0)).cast("int").alias("days_expired")))
    if labelled:
        later = _topup_window(t.topups, shift_day(first, 1), shift_day(last_date, 5))
        hits = (_tag_dates(later, dates, F.to_date("topup_at"), 1, 5)
                .select(*keys).distinct().withColumn("label", F.lit(1)))
        out = out.join(hits, keys, "left").withColumn("label", F.coalesce("label", F.lit(0)).cast("int"))
    else:
        out = out.withColumn("label", F.lit(None).cast("int"))
    return out.select(*keys, *FEATURES, "label")


# ---- jobs over a table root ------------------------------------------------

DEFAULT_FEATURE_DATES = [dt.date(2024, 1, 10), dt.date(2024, 1, 20), dt.date(2024, 1, 30)]


def topup_cycle_lines_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          max_cycles: int | None = 6) -> DataFrame:
    t = Tables(spark, root)
    return topup_cycle_lines(t.subscriber_snapshot, t.quality_scores, t.topups, as_of, max_cycles)


def recent_usage_5d_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    base = eligible_prepaid_base(t.subscriber_snapshot, t.quality_scores, as_of)
    return recent_usage(base, t.voice_daily, t.data_daily, as_of)


def bundle_expiry_days_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    base = eligible_prepaid_base(t.subscriber_snapshot, t.quality_scores, as_of)
    return bundle_expiry(base, t.bundles, t.products, as_of)


def topup_label_5d_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    cycle = topup_cycle_lines(t.subscriber_snapshot, t.quality_scores, t.topups, as_of)
    return topup_label(cycle, t.topups, as_of)


def time_to_next_topup_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    cycle = topup_cycle_lines(t.subscriber_snapshot, t.quality_scores, t.topups, as_of)
    return time_to_next_topup(cycle, t.topups, as_of)


def topup_feature_table_job(spark: SparkSession, root: str,
                            as_of_dates: Sequence = tuple(DEFAULT_FEATURE_DATES),
                            labelled: bool = True, out_dir: str | None = None) -> DataFrame:
    """Build the stacked feature set and write it partitioned by score_date."""
    from ..sources.sinks import overwrite_partitions
    from ..session import table_path

    feats = topup_feature_table(Tables(spark, root), as_of_dates, labelled)
    path = table_path(spark, own_name("topup_features", root), out_dir)
    days = [date_lit(d) for d in as_of_dates]
    return overwrite_partitions(feats, path, ["score_date"], F.col("score_date").isin(days))


# ---- DuckDB check SQL for the defaults above ---------------------------

_ELIGIBLE_CTE = """
base AS (
  SELECT subscriber_id, max(CASE WHEN movement = 'ACTIVACION' THEN 1 ELSE 0 END) AS is_new
  FROM subscriber_snapshot
  WHERE period = {period} AND service = 'Prepaid' AND status = 'Active'
    AND movement IN ('ACTIVACION', 'PERMANECE')
  GROUP BY subscriber_id),
scored AS (SELECT * FROM quality_scores WHERE score_date <= DATE '{d}'),
newest AS (SELECT subscriber_id, max(score_date) AS nd FROM scored GROUP BY subscriber_id),
good AS (
  SELECT s.subscriber_id FROM scored s JOIN newest n
    ON s.subscriber_id = n.subscriber_id AND s.score_date = n.nd
  GROUP BY s.subscriber_id HAVING max(s.prediction) = 0),
eligible AS (SELECT b.* FROM base b JOIN good g USING (subscriber_id))"""

_CYCLE_CTE = _ELIGIBLE_CTE + """,
last_topup AS (
  SELECT subscriber_id, topup_at AS last_topup_at, amount AS last_amount FROM (
    SELECT t.*, row_number() OVER (PARTITION BY subscriber_id
                                   ORDER BY topup_at DESC, topup_id DESC) AS rn
    FROM topups t WHERE CAST(topup_at AS DATE) <= DATE '{d}') WHERE rn = 1),
cycle AS (
  SELECT e.subscriber_id, DATE '{d}' AS score_date, l.last_topup_at, l.last_amount,
         CAST(date_diff('day', CAST(l.last_topup_at AS DATE), DATE '{d}') / 5 - 1 AS INTEGER) AS cycle,
         e.is_new, DATE '{d}' - INTERVAL 5 DAY AS cycle_start
  FROM eligible e JOIN last_topup l USING (subscriber_id)
  WHERE date_diff('day', CAST(l.last_topup_at AS DATE), DATE '{d}') % 5 = 0
    AND date_diff('day', CAST(l.last_topup_at AS DATE), DATE '{d}') BETWEEN 5 AND 35)"""


def _fill(sql: str, d: dt.date = DEFAULT_AS_OF) -> str:
    return sql.replace("{period}", str(period_of(d))).replace("{d}", d.isoformat())


TOPUP_CYCLE_LINES_SQL = _fill("WITH " + _CYCLE_CTE + """
SELECT subscriber_id, score_date, last_topup_at, last_amount, cycle, is_new,
       CAST(cycle_start AS DATE) AS cycle_start FROM cycle""")

RECENT_USAGE_5D_SQL = _fill("WITH " + _ELIGIBLE_CTE + """,
v AS (SELECT subscriber_id, sum(calls) AS calls, sum(duration) AS call_duration,
             count(DISTINCT day) AS call_days
      FROM voice_daily WHERE service = 'Prepaid' AND direction = 'SALIENTE'
        AND day BETWEEN DATE '{d}' - INTERVAL 5 DAY AND DATE '{d}' - INTERVAL 1 DAY
      GROUP BY 1),
dd AS (SELECT subscriber_id, sum(total_bytes) AS bytes, count(DISTINCT day) AS data_days
       FROM data_daily WHERE service = 'Prepaid'
         AND day BETWEEN DATE '{d}' - INTERVAL 5 DAY AND DATE '{d}' - INTERVAL 1 DAY
       GROUP BY 1)
SELECT e.subscriber_id, coalesce(v.calls, 0) AS calls, coalesce(v.call_duration, 0) AS call_duration,
       coalesce(v.call_days, 0) AS call_days,
       coalesce(CAST(round(CAST(dd.bytes AS DECIMAL(38,6)) / 1048576, 0) AS BIGINT), 0) AS mb,
       coalesce(dd.data_days, 0) AS data_days
FROM eligible e LEFT JOIN v USING (subscriber_id) LEFT JOIN dd USING (subscriber_id)""")

BUNDLE_EXPIRY_DAYS_SQL = _fill("WITH " + _ELIGIBLE_CTE + """,
cat AS (SELECT name, max(duration_days) AS duration_days FROM products WHERE kind = 'BUNDLE' GROUP BY name),
b AS (
  SELECT x.subscriber_id, x.name, x.bought_at, coalesce(c.duration_days, 3) AS duration_days,
         row_number() OVER (PARTITION BY x.subscriber_id ORDER BY x.bought_at DESC, x.bundle_id DESC) AS rn
  FROM bundles x JOIN cat c ON x.name = c.name
  WHERE x.service = 'Prepaid' AND CAST(x.bought_at AS DATE) <= DATE '{d}' - INTERVAL 5 DAY
    AND x.subscriber_id IN (SELECT subscriber_id FROM eligible))
SELECT subscriber_id, name AS bundle_name, bought_at, CAST(duration_days AS INTEGER) AS duration_days,
       bought_at + duration_days * INTERVAL 1 DAY AS expires_at,
       CAST(round(date_diff('microsecond', bought_at + duration_days * INTERVAL 1 DAY,
                            TIMESTAMP '{d} 00:00:00') / 86400000000.0, 0) AS INTEGER) AS days_expired
FROM b WHERE rn = 1""")

TOPUP_LABEL_5D_SQL = _fill("WITH " + _CYCLE_CTE + """
SELECT c.subscriber_id, c.score_date,
       CASE WHEN EXISTS (SELECT 1 FROM topups t WHERE t.subscriber_id = c.subscriber_id
                         AND CAST(t.topup_at AS DATE) BETWEEN DATE '{d}' + INTERVAL 1 DAY
                                                          AND DATE '{d}' + INTERVAL 5 DAY)
            THEN 1 ELSE 0 END AS label
FROM cycle c""")

TIME_TO_NEXT_TOPUP_SQL = _fill("WITH " + _CYCLE_CTE + """,
nxt AS (
  SELECT subscriber_id, topup_at, amount FROM (
    SELECT t.*, row_number() OVER (PARTITION BY subscriber_id ORDER BY topup_at, topup_id) AS rn
    FROM topups t WHERE topup_at >= TIMESTAMP '{d} 00:00:00' + INTERVAL 1 DAY) WHERE rn = 1)
SELECT c.subscriber_id, c.score_date, n.topup_at AS next_topup_at, n.amount AS next_amount,
       CAST(floor(date_diff('microsecond', TIMESTAMP '{d} 00:00:00', n.topup_at) / 86400000000.0) AS INTEGER)
         AS days_to_next,
       CASE WHEN n.topup_at IS NULL THEN 0 ELSE 1 END AS returned
FROM cycle c LEFT JOIN nxt n USING (subscriber_id)""")
