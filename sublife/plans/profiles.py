"""How lines were won, what they usually buy, and how flagged customers overlap with serial porters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import period_of, shift_day, ts_lit
from ..functions.text import clean_msisdn, standard_carrier
from ..operators.aggregates import favourite
from ..operators.joins import assemble, dimension_join
from ..operators.windows import latest
from ..sources.tables import Tables
from .porting import _CLEAN_CTE, port_log_clean
from .postpaid import LIVE_ORDER, _live_rows_sql, _std, live_rows
from .reports import unique_topups

AS_OF = dt.date(2024, 1, 20)
HOPPER_AS_OF = dt.date(2024, 3, 1)
HOME = "HALO MOVIL"
NEW_LINE = "LINEA NUEVA"
#: A top-up from the first to before the second hour is made by day.
DAY_HOURS = (9, 18)


def activation_origin(snapshot: DataFrame, as_of) -> DataFrame:
    """(subscriber_id, activation_type, origin) of each live postpaid line.

    The line's activation is the row of the same activation time, else the
    newest one under the number that the line has now.  The two conditions are two equi-joins,
    so a line with a long history is never compared row by row.
    """
    m = period_of(as_of)
    rows = live_rows(snapshot, m).groupBy("subscriber_id", *LIVE_ORDER).agg(F.min("msisdn").alias("msisdn"))
    lines = latest(rows, "subscriber_id", LIVE_ORDER, ["activated_at", "origin_carrier", "msisdn"])
    won = (snapshot.where((F.col("period") <= m) & (F.col("service") == "Postpaid") & (F.col("movement") == "ACTIVACION"))
           .select("subscriber_id", "activated_at", "msisdn", "movement_type").distinct())
    by_time = won.groupBy("subscriber_id", "activated_at").agg(F.min("movement_type").alias("same_time"))
    by_number = won.groupBy("subscriber_id", "msisdn").agg(
        F.min_by("movement_type", F.struct(-F.unix_micros(F.col("activated_at").cast("timestamp")), F.col("movement_type")))
        .alias("same_number"))
    found = (lines.join(by_time, ["subscriber_id", "activated_at"], "left")
             .join(by_number, ["subscriber_id", "msisdn"], "left"))
    kind = F.coalesce("same_time", "same_number", F.lit("GROSS MIGRACION"))
    known = F.coalesce(standard_carrier("origin_carrier"), F.lit(NEW_LINE))
    origin = (F.when(kind == "GROSS NUEVO", NEW_LINE).when(kind == "GROSS MIGRACION", HOME)
              .when((kind == "GROSS PORTABILIDAD") & (known == NEW_LINE), "OTRO").otherwise(known))
    return found.select("subscriber_id", kind.alias("activation_type"), origin.alias("origin"))


def prepaid_commercial_profile(snapshot: DataFrame, sellers: DataFrame, bundles: DataFrame, topups: DataFrame,
                               as_of) -> DataFrame:
    """Dealer, region, origin, favourite and last bundle, and usual top-up time of each prepaid line of the month."""
    origin = F.coalesce(standard_carrier("origin_carrier"), F.lit(NEW_LINE))
    rows = snapshot.where((F.col("period") == period_of(as_of)) & (F.col("service") == "Prepaid"))
    base = (rows.select("subscriber_id", "movement_day", "activated_at", "seller_key", origin.alias("origin"))
            .groupBy("subscriber_id", "movement_day", "activated_at", "seller_key").agg(F.min("origin").alias("origin")))
    base = latest(base, "subscriber_id", ["movement_day", "activated_at", "seller_key"], ["seller_key", "origin"])
    base = dimension_join(base, sellers.select("seller_key", "dealer", "region"), "seller_key", "left")
    bought = bundles.where((F.col("service") == "Prepaid") & (F.col("bought_at") < ts_lit(as_of)))

    def usual(days: int, name: str) -> DataFrame:
        recent = bought.where(F.col("bought_at") >= ts_lit(shift_day(as_of, -days)))
        return favourite(recent, "subscriber_id", "name", f"{name}_count", "_n").select(
            "subscriber_id", F.col("name").alias(name), f"{name}_count")

    last = latest(bought, "subscriber_id", ["bought_at", "bundle_id"], ["name"]).withColumnRenamed("name", "last_bundle")
    recent = unique_topups(topups).where((F.col("topup_at") >= ts_lit(shift_day(as_of, -90))) & (F.col("topup_at") < ts_lit(as_of)))
    by_day = F.count_if((F.hour("topup_at") >= DAY_HOURS[0]) & (F.hour("topup_at") < DAY_HOURS[1]))
    slots = recent.groupBy("subscriber_id").agg(
        F.when(2 * by_day >= F.count("*"), "DIA").otherwise("NOCHE").alias("topup_slot"))
    joined = assemble(base, [usual(30, "fav_1m"), usual(90, "fav_3m"), last, slots], "subscriber_id")
    return joined.select("subscriber_id", "dealer", "region", "origin", "fav_1m",
                         F.coalesce("fav_1m_count", F.lit(0)).alias("fav_1m_count"), "fav_3m",
                         F.coalesce("fav_3m_count", F.lit(0)).alias("fav_3m_count"), "last_bundle", "topup_slot")


def flagged_hopper_overlap(snapshot: DataFrame, ports: DataFrame, flagged: Sequence[int], as_of,
                           min_ports: int = 4) -> DataFrame:
    """Lines, activations, disconnections and net adds by service, flagged customer and serial porter."""
    rows = snapshot.where(F.col("period") <= period_of(as_of))
    listed = F.col("customer_key").isin([k for k in flagged if k not in (-1, -2)])
    often = (port_log_clean(ports).where(F.col("ported_at") <= ts_lit(as_of)).groupBy("msisdn").count()
             .where(F.col("count") >= min_ports).select("msisdn"))
    hoppers = (rows.select("subscriber_id", clean_msisdn("msisdn").alias("msisdn")).distinct()
               .join(often, "msisdn", "left_semi").select("subscriber_id").distinct().withColumn("hopper", F.lit(1)))
    marks = (rows.groupBy("subscriber_id").agg(F.max(listed.cast("int")).alias("flagged"))
             .join(hoppers, "subscriber_id", "left"))
    # One row per line, service and day first: repeated rows and long histories shrink before the join.
    days = rows.groupBy("subscriber_id", "service", "movement_day").agg(
        F.max((F.col("movement") == "ACTIVACION").cast("int")).alias("won"),
        F.max((F.col("movement") == "DESCONEXION").cast("int")).alias("lost"))
    lines = days.groupBy("subscriber_id", "service").agg(F.sum("won").alias("won"), F.sum("lost").alias("lost"))
    return (lines.join(marks, "subscriber_id")
            .groupBy("service", F.coalesce("flagged", F.lit(0)).alias("flagged"), F.coalesce("hopper", F.lit(0)).alias("hopper"))
            .agg(F.count("*").alias("lines"), F.sum("won").alias("activations"), F.sum("lost").alias("disconnections"),
                 (F.sum("won") - F.sum("lost")).alias("net_adds")))


# ---- jobs -------------------------------------------------------------------------

#: Customers under review, by default.
FLAGGED_CUSTOMERS = tuple(range(7_000_000_000, 7_000_000_700, 7))


def activation_origin_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return activation_origin(Tables(spark, root).subscriber_snapshot, as_of)


def prepaid_commercial_profile_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return prepaid_commercial_profile(t.subscriber_snapshot, t.sellers, t.bundles, t.topups, as_of)


def flagged_hopper_overlap_job(spark: SparkSession, root: str, flagged: Sequence[int] = FLAGGED_CUSTOMERS,
                               as_of=HOPPER_AS_OF, min_ports: int = 4) -> DataFrame:
    t = Tables(spark, root)
    return flagged_hopper_overlap(t.subscriber_snapshot, t.ports, flagged, as_of, min_ports)


# ---- the same results in SQL ------------------------------------------------------

PREPAID_COMMERCIAL_PROFILE_SQL = f"""
WITH b AS (SELECT * FROM bundles WHERE service = 'Prepaid' AND bought_at < TIMESTAMP '{AS_OF}'),
f AS (SELECT subscriber_id, days, name, n FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id, days ORDER BY n DESC, name) rn FROM (
    SELECT subscriber_id, days, name, count(*) n FROM b, (VALUES (30), (90)) v(days)
    WHERE bought_at >= TIMESTAMP '{AS_OF}' - to_days(days) GROUP BY ALL)) WHERE rn = 1),
l AS (SELECT subscriber_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY bought_at DESC, bundle_id DESC) rn FROM b) WHERE rn = 1),
t AS (SELECT subscriber_id,
    CASE WHEN 2 * count(*) FILTER (hour(topup_at) BETWEEN 9 AND 17) >= count(*) THEN 'DIA' ELSE 'NOCHE' END AS slot
  FROM (SELECT DISTINCT * FROM topups)
  WHERE topup_at >= TIMESTAMP '{AS_OF}' - INTERVAL 90 DAY AND topup_at < TIMESTAMP '{AS_OF}' GROUP BY 1),
s AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY movement_day DESC, activated_at DESC, seller_key DESC, origin) rn
  FROM (SELECT *, coalesce({_std('origin_carrier')}, 'LINEA NUEVA') AS origin FROM subscriber_snapshot
        WHERE period = {period_of(AS_OF)} AND service = 'Prepaid')) WHERE rn = 1)
SELECT s.subscriber_id, d.dealer, d.region, s.origin, m.name, coalesce(m.n, 0), q.name, coalesce(q.n, 0), l.name, t.slot
FROM s LEFT JOIN sellers d USING (seller_key) LEFT JOIN (SELECT * FROM f WHERE days = 30) m ON m.subscriber_id = s.subscriber_id
LEFT JOIN (SELECT * FROM f WHERE days = 90) q ON q.subscriber_id = s.subscriber_id
LEFT JOIN l ON l.subscriber_id = s.subscriber_id LEFT JOIN t ON t.subscriber_id = s.subscriber_id
"""

ACTIVATION_ORIGIN_SQL = f"""
WITH {_live_rows_sql(period_of(AS_OF))},
n AS (SELECT subscriber_id, activated_at, coalesce({_std('origin_carrier')}, 'LINEA NUEVA') AS known, msisdn FROM live),
c AS (SELECT n.*, x.movement_type, row_number() OVER (PARTITION BY n.subscriber_id
    ORDER BY x.activated_at = n.activated_at DESC, x.activated_at DESC, x.movement_type) rn
  FROM n LEFT JOIN subscriber_snapshot x ON x.subscriber_id = n.subscriber_id AND x.period <= {period_of(AS_OF)}
    AND x.service = 'Postpaid' AND x.movement = 'ACTIVACION' AND (x.activated_at = n.activated_at OR x.msisdn = n.msisdn)),
k AS (SELECT subscriber_id, known, coalesce(movement_type, 'GROSS MIGRACION') AS kind FROM c WHERE rn = 1)
SELECT subscriber_id, kind, CASE WHEN kind = 'GROSS NUEVO' THEN 'LINEA NUEVA' WHEN kind = 'GROSS MIGRACION' THEN 'HALO MOVIL'
  WHEN kind = 'GROSS PORTABILIDAD' AND known = 'LINEA NUEVA' THEN 'OTRO' ELSE known END FROM k
"""

FLAGGED_HOPPER_OVERLAP_SQL = f"""
WITH {_CLEAN_CTE},
h AS (SELECT msisdn FROM clean WHERE ported_at <= TIMESTAMP '{HOPPER_AS_OF}' GROUP BY 1 HAVING count(*) >= 4),
r AS (SELECT * FROM subscriber_snapshot WHERE period <= {period_of(HOPPER_AS_OF)}),
m AS (SELECT subscriber_id, max(CASE WHEN customer_key IN ({", ".join(map(str, FLAGGED_CUSTOMERS))}) THEN 1 ELSE 0 END) AS flagged,
  max(CASE WHEN msisdn IN (SELECT msisdn FROM h) THEN 1 ELSE 0 END) AS hopper FROM r GROUP BY 1)
SELECT service, flagged, hopper, count(DISTINCT subscriber_id),
  count(DISTINCT (subscriber_id, movement_day)) FILTER (movement = 'ACTIVACION') AS a,
  count(DISTINCT (subscriber_id, movement_day)) FILTER (movement = 'DESCONEXION') AS d, a - d
FROM r JOIN m USING (subscriber_id) GROUP BY 1, 2, 3
"""
