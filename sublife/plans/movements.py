"""What happened to the subscriber base: movement report, monthly reconciliation and line histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import period_end, shift_period_col
from ..functions.text import standard_carrier
from ..operators.joins import dimension_join
from ..operators.windows import latest
from ..session import table_path
from ..sources.sinks import refresh_table
from ..sources.tables import Tables
from .postpaid import _std
from .quality import latest_prediction

PERIOD = 202401
MISSING = "SIN DATO"
STATE = ["service", "status", "plan_key", "customer_key"]


def movement_report(snapshot: DataFrame, sellers: DataFrame, quality: DataFrame, period: int,
                    service: str = "Prepaid") -> DataFrame:
    """Lines of each movement type by tenure, origin, destination, days, region, channel and quality.

    All dimensions come from one scan by grouping sets; ``share`` is the percentage
    within the movement type.
    """
    rows = snapshot.where((F.col("period") == period) & (F.col("service") == service))
    carriers = ["origin_carrier", "destination_carrier"]
    newest = [-F.unix_date("movement_day"), -F.unix_micros(F.col("activated_at").cast("timestamp")), -F.col("seller_key")]
    first = [x for c in carriers for x in (F.col(c).isNull(), F.col(c))]
    lines = latest(rows, ["subscriber_id", "movement_type"], newest + first,
                   ["movement_day", "activated_at", "seller_key", *carriers], earliest=True)
    lines = dimension_join(lines, sellers.select("seller_key", "region", "channel"), "seller_key")
    lines = lines.join(latest_prediction(quality, period_end(period), "quality"), "subscriber_id", "left")
    tenure = F.datediff("movement_day", F.to_date("activated_at"))
    values = {
        "tenure": F.when(tenure < 30, "<30").when(tenure <= 60, "30-60").when(tenure <= 90, "61-90").otherwise(">90"),
        "origin": standard_carrier("origin_carrier"), "destination": standard_carrier("destination_carrier"),
        "activation_day": F.to_date("activated_at"), "movement_day": F.col("movement_day"),
        "region": F.col("region"), "channel": F.col("channel"), "quality": F.col("quality")}
    lines = lines.select("movement_type", *(F.coalesce(v.cast("string"), F.lit(MISSING)).alias(k) for k, v in values.items()))
    names = list(values)
    # Only the dimension of a grouping set keeps its value; the others are null there.
    dimension = reduce(lambda found, n: found.when(F.grouping(n) == 0, n), names[1:], F.when(F.grouping(names[0]) == 0, names[0]))
    per = lines.groupingSets([["movement_type", n] for n in names], "movement_type", *names).agg(
        dimension.alias("dimension"), F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("movement_type", "dimension"))
    return per.select("movement_type", "dimension", F.coalesce(*names).alias("value"), "lines",
                      (100.0 * F.col("lines") / total).alias("share"))


def base_reconciliation(snapshot: DataFrame) -> DataFrame:
    """Opening lines, joiners, leavers and closing lines per month and service.

    The ``unrecorded`` columns count changes without a movement row that explains them.
    """
    last = F.max(F.struct("movement_day", F.col("movement") != "DESCONEXION"))["col2"]
    months = snapshot.groupBy("subscriber_id", "service", "period").agg(
        last.alias("live"), F.max(F.col("movement") == "ACTIVACION").alias("came"),
        F.max(F.col("movement") == "DESCONEXION").alias("went"))
    # Each month counts for itself and as the month before the next one.
    sides = F.array(
        F.struct("period", F.col("live").alias("now"), F.lit(False).alias("before"), "came", "went"),
        F.struct(shift_period_col("period", 1).alias("period"), F.lit(False).alias("now"), F.col("live").alias("before"),
                 F.lit(False).alias("came"), F.lit(False).alias("went")))
    lines = (months.select("subscriber_id", "service", F.explode(sides).alias("m")).groupBy("subscriber_id", "service", "m.period")
             .agg(*(F.max(f"m.{c}").alias(c) for c in ("now", "before", "came", "went"))))
    joined, left = F.expr("now AND NOT before"), F.expr("before AND NOT now")
    counts = lines.groupBy("service", "period").agg(
        F.count_if("before").alias("opening"), F.count_if(joined).alias("joined"),
        F.count_if(joined & ~F.col("came")).alias("joined_unrecorded"), F.count_if(left).alias("left_base"),
        F.count_if(left & ~F.col("went")).alias("left_unrecorded"), F.count_if("now").alias("closing"))
    grid = (snapshot.agg(F.collect_set("service").alias("services"), F.array_sort(F.collect_set("period")).alias("periods"))
            .select(F.explode("services").alias("service"), F.expr("slice(periods, 2, size(periods))").alias("periods"))
            .select("service", F.explode("periods").alias("period")))
    return grid.join(counts, ["service", "period"], "left").select(
        "period", "service", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts.columns[2:]))


def subscriber_history(snapshot: DataFrame) -> DataFrame:
    """One row per line and unbroken stretch of months with the same service, status, plan and customer."""
    states = latest(snapshot, ["subscriber_id", "period"],
                    ["movement_day", F.col("movement") != "DESCONEXION", "activated_at", *STATE], STATE)
    month = F.floor(F.col("period") / 100) * 12 + F.col("period") % 100
    # Consecutive months of one state keep the same distance to their position.
    place = F.row_number().over(Window.partitionBy("subscriber_id", *STATE).orderBy("period"))
    return (states.withColumn("run", month - place).groupBy("subscriber_id", *STATE, "run")
            .agg(F.min("period").alias("valid_from"), F.max("period").alias("valid_to"), F.count(F.lit(1)).cast("int").alias("months"))
            .select("subscriber_id", "valid_from", "valid_to", "months", *STATE))


def movement_report_job(spark: SparkSession, root: str, period: int = PERIOD, service: str = "Prepaid") -> DataFrame:
    t = Tables(spark, root)
    return movement_report(t.subscriber_snapshot, t.sellers, t.quality_scores, period, service)


def base_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return base_reconciliation(Tables(spark, root).subscriber_snapshot)


def subscriber_history_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all lines as a table and return it."""
    t = Tables(spark, root)
    return refresh_table(subscriber_history(t.subscriber_snapshot), table_path(spark, t.own_name("subscriber_history"), out_dir))


_DIMENSIONS = {"tenure": "tenure", "origin": "origin", "destination": "destination",
               "activation_day": "CAST(CAST(activated_at AS DATE) AS VARCHAR)", "movement_day": "CAST(movement_day AS VARCHAR)",
               "region": "region", "channel": "channel", "quality": "CAST(prediction AS VARCHAR)"}
_PER_DIMENSION = " UNION ALL ".join(
    f"SELECT movement_type, '{name}' AS dimension, coalesce({value}, 'SIN DATO') AS value FROM l" for name, value in _DIMENSIONS.items())

MOVEMENT_REPORT_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY subscriber_id, movement_type ORDER BY movement_day DESC, activated_at DESC,
    seller_key DESC, origin_carrier NULLS LAST, destination_carrier NULLS LAST) rn
  FROM subscriber_snapshot WHERE period = {PERIOD} AND service = 'Prepaid'),
q AS (SELECT subscriber_id, prediction FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id
    ORDER BY score_date DESC, prediction DESC, probability DESC, seller_key DESC) rn
  FROM quality_scores WHERE score_date <= DATE '{period_end(PERIOD)}') WHERE rn = 1),
l AS (SELECT s.*, x.region, x.channel, q.prediction, {_std('origin_carrier')} AS origin, {_std('destination_carrier')} AS destination,
    CASE WHEN d < 30 THEN '<30' WHEN d <= 60 THEN '30-60' WHEN d <= 90 THEN '61-90' ELSE '>90' END AS tenure
  FROM (SELECT *, date_diff('day', CAST(activated_at AS DATE), movement_day) AS d FROM s WHERE rn = 1) s
  LEFT JOIN sellers x USING (seller_key) LEFT JOIN q USING (subscriber_id)),
v AS ({_PER_DIMENSION})
SELECT *, 100.0 * lines / sum(lines) OVER (PARTITION BY movement_type, dimension)
FROM (SELECT movement_type, dimension, value, count(*) AS lines FROM v GROUP BY ALL)
"""

BASE_RECONCILIATION_SQL = """
WITH m AS (SELECT subscriber_id, service, period, arg_max(movement <> 'DESCONEXION', (movement_day, movement <> 'DESCONEXION')) AS live,
    bool_or(movement = 'ACTIVACION') AS came, bool_or(movement = 'DESCONEXION') AS went FROM subscriber_snapshot GROUP BY 1, 2, 3),
g AS (SELECT service, period, CASE WHEN period % 100 = 1 THEN period - 89 ELSE period - 1 END AS before
  FROM (SELECT DISTINCT service FROM m), (SELECT DISTINCT period FROM m) WHERE period > (SELECT min(period) FROM m)),
o AS (SELECT g.service, g.period, m.subscriber_id FROM g JOIN m ON m.service = g.service AND m.period = g.before AND m.live),
c AS (SELECT g.service, g.period, m.subscriber_id FROM g JOIN m USING (service, period) WHERE m.live),
f AS (SELECT service, period, subscriber_id, o.subscriber_id IS NOT NULL AS was, c.subscriber_id IS NOT NULL AS now
  FROM o FULL JOIN c USING (service, period, subscriber_id))
SELECT g.period, g.service, count(*) FILTER (was), count(*) FILTER (now AND NOT was), count(*) FILTER (now AND NOT was AND NOT coalesce(came, false)),
  count(*) FILTER (was AND NOT now), count(*) FILTER (was AND NOT now AND NOT coalesce(went, false)), count(*) FILTER (now)
FROM g LEFT JOIN f USING (service, period) LEFT JOIN m USING (service, period, subscriber_id) GROUP BY 1, 2
"""

SUBSCRIBER_HISTORY_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id, period ORDER BY movement_day DESC,
    movement = 'DESCONEXION', activated_at DESC, service DESC, status DESC, plan_key DESC, customer_key DESC) rn
  FROM subscriber_snapshot) WHERE rn = 1),
l AS (SELECT *, (period // 100) * 12 + period % 100 AS month,
    lag((period // 100) * 12 + period % 100) OVER w AS month_before,
    lag((service, status, plan_key, customer_key)) OVER w AS before FROM s WINDOW w AS (PARTITION BY subscriber_id ORDER BY period)),
r AS (SELECT *, sum(CASE WHEN month = month_before + 1 AND before = (service, status, plan_key, customer_key) THEN 0 ELSE 1 END)
    OVER (PARTITION BY subscriber_id ORDER BY period) AS run FROM l)
SELECT subscriber_id, min(period), max(period), count(*), any_value(service), any_value(status), any_value(plan_key), any_value(customer_key)
FROM r GROUP BY subscriber_id, run
"""
