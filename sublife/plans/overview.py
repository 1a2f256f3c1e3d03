"""Overviews for those who are new to the warehouse: what its columns hold, and who sells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import safe_pct
from ..operators.joins import dimension_join
from ..operators.rows import recode_top
from ..sources.schemas import SCHEMAS
from ..sources.tables import Tables, columns

TOP_DEALERS = 10


def warehouse_columns(t: Tables) -> DataFrame:
    """Per table and column: place, type, rows, and rows without a value (null or blank text).

    Each table is scanned once and reduced to one row before its columns are listed.
    """
    parts = []
    for name in SCHEMAS:
        listed = columns(t.spark, t.root, name)
        blank = {c: F.col(c).isNull() | (F.trim(c) == "") if kind == "string" else F.col(c).isNull() for c, kind in listed}
        counts = t.get(name).agg(F.count("*").alias("rows"), *[F.count_if(missing).alias(c) for c, missing in blank.items()])
        each = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                                  F.lit(kind).alias("type"), F.col("rows"), F.col(c).alias("missing"))
                         for i, (c, kind) in enumerate(listed, 1)])
        parts.append(counts.select(F.inline(each)))
    return reduce(DataFrame.unionAll, parts)


def activations_by_dealer(snapshot: DataFrame, sellers: DataFrame, keep: int = TOP_DEALERS, service: str = "Prepaid") -> DataFrame:
    """Lines activated per month and dealer, with their share of the month.

    The ``keep`` dealers with the most activations over all months keep their name, all others
    are pooled as OTROS.  Activations without a known seller have a null dealer.
    """
    won = snapshot.where((F.col("movement") == "ACTIVACION") & (F.col("service") == service))
    sold = dimension_join(won, sellers.select("seller_key", "dealer"), "seller_key", "left").select("period", "dealer", "subscriber_id")
    named = recode_top(sold.distinct(), "dealer", keep)
    per = named.groupBy("period", "dealer").agg(F.countDistinct("subscriber_id").alias("lines"))
    months = per.groupBy("period").agg(F.sum("lines").alias("all_lines"))
    return per.join(months, "period").select("period", "dealer", "lines", safe_pct("lines", "all_lines").alias("share"))


def warehouse_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_columns(Tables(spark, root))


def activations_by_dealer_job(spark: SparkSession, root: str, keep: int = TOP_DEALERS) -> DataFrame:
    t = Tables(spark, root)
    return activations_by_dealer(t.subscriber_snapshot, t.sellers, keep)


WAREHOUSE_COLUMNS_SQL = " UNION ALL ".join(f"""
SELECT '{name}', {i}, '{f.name}', '{f.dataType.simpleString()}', count(*), count(*) FILTER ({f.name} IS NULL OR trim({f.name}::text) = '')
FROM {name}""" for name, schema in SCHEMAS.items() for i, f in enumerate(schema, 1))

ACTIVATIONS_BY_DEALER_SQL = f"""
WITH sold AS (SELECT DISTINCT x.period, s.dealer, x.subscriber_id
              FROM subscriber_snapshot x LEFT JOIN sellers s ON s.seller_key = x.seller_key
              WHERE x.movement = 'ACTIVACION' AND x.service = 'Prepaid'),
top AS (SELECT dealer FROM sold WHERE dealer IS NOT NULL GROUP BY dealer ORDER BY count(*) DESC, dealer LIMIT {TOP_DEALERS}),
named AS (SELECT period, subscriber_id,
                 CASE WHEN dealer IS NULL OR dealer IN (SELECT dealer FROM top) THEN dealer ELSE 'OTROS' END AS dealer FROM sold),
per AS (SELECT period, dealer, count(DISTINCT subscriber_id) AS lines FROM named GROUP BY ALL)
SELECT period, dealer, lines, 100.0 * lines / sum(lines) OVER (PARTITION BY period) FROM per
"""
