"""Retention queue: customers who asked for a porting PIN, to be called before they leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_key
from ..functions.text import clean_msisdn
from ..operators.joins import dimension_join
from ..operators.windows import latest
from ..session import table_path
from ..sources.tables import Tables, table_location
from .counted_once import run_available, table_stream


def with_owner(pins: DataFrame, snapshot: DataFrame, customers: DataFrame) -> DataFrame:
    """The numbers that were ours before the month of the day, with the line and its customer's name.

    The number's latest snapshot row of an earlier month decides; of rows of
    one day a live one comes first.
    """
    months = pins.select("msisdn", month_key("day").alias("month")).distinct()
    rows = snapshot.withColumn("msisdn", clean_msisdn("msisdn")).join(months, "msisdn").where("period < month")
    live = F.col("movement").isin("ACTIVACION", "PERMANECE").cast("int")
    owners = latest(rows, ["msisdn", "month"],
                    ["period", "movement_day", live, "subscriber_id", "activated_at", "customer_key", "service"],
                    ["subscriber_id", "service", "customer_key", "movement"]).where("movement <> 'DESCONEXION'")
    found = pins.withColumn("month", month_key("day")).join(owners, ["msisdn", "month"])
    return (dimension_join(found, customers.select("customer_key", F.trim("name").alias("name")), "customer_key")
            .select("msisdn", "day", "pins", "first_pin_at", "subscriber_id", "service", "name"))


def run_pin_queue(t: Tables, feed: str, out_path: str, max_files: int | None = None) -> DataFrame:
    """Add the PINs newly available in the feed and return the whole queue; a repeated row is one PIN, however late it comes."""
    requests = table_stream(t.spark, feed, "port_requests", max_files)
    rows = requests.where((F.col("kind") == "PIN") & F.col("created_at").isNotNull()).select(
        clean_msisdn("msisdn").alias("msisdn"), F.to_date("created_at").alias("day"), F.lit(1).cast("long").alias("pins"),
        "created_at", F.col("created_at").alias("first_pin_at"))
    pins = run_available(rows, ["msisdn", "created_at"], ["msisdn", "day"], {"pins": F.sum, "first_pin_at": F.min}, out_path)
    return with_owner(pins, t.subscriber_snapshot, t.customers)


def pin_retention_queue_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return run_pin_queue(t, table_location(root, "port_requests"), table_path(spark, t.own_name("pin_retention_queue"), out_dir))


PIN_RETENTION_QUEUE_SQL = """
WITH p AS (SELECT CASE WHEN length(trim(msisdn)) = 12 AND trim(msisdn) LIKE '57%' THEN substr(trim(msisdn), 3) ELSE trim(msisdn) END AS number,
             CAST(created_at AS DATE) AS day, count(DISTINCT created_at) AS pins, min(created_at) AS first_pin_at
           FROM port_requests WHERE kind = 'PIN' AND created_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN length(trim(msisdn)) = 12 AND trim(msisdn) LIKE '57%' THEN substr(trim(msisdn), 3) ELSE trim(msisdn) END AS number
      FROM subscriber_snapshot),
o AS (SELECT p.*, s.subscriber_id, s.service, s.customer_key, s.movement,
        row_number() OVER (PARTITION BY p.number, p.day ORDER BY s.period DESC, s.movement_day DESC, s.movement = 'DESCONEXION',
                           s.subscriber_id DESC, s.activated_at DESC, s.customer_key DESC, s.service DESC) AS place
      FROM p JOIN s ON s.number = p.number AND s.period < year(p.day) * 100 + month(p.day))
SELECT o.number, day, pins, first_pin_at, subscriber_id, service, trim(c.name)
FROM o LEFT JOIN customers c USING (customer_key) WHERE place = 1 AND movement <> 'DESCONEXION'
"""
