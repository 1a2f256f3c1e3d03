"""Audit of the warehouse's keys before the monthly jobs run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables

LINES = "subscriber_snapshot.subscriber_id"
#: Table, its key columns, and the master column that each belongs to.
KEYS = {
    "subscriber_snapshot": {"customer_key": "customers.customer_key", "seller_key": "sellers.seller_key",
                            "plan_key": "products.product_key"},
    "topups": {"subscriber_id": LINES},
    "bundles": {"subscriber_id": LINES},
    "quality_scores": {"subscriber_id": LINES, "seller_key": "sellers.seller_key"},
    "voice_daily": {"subscriber_id": LINES},
    "data_daily": {"subscriber_id": LINES},
    "invoices": {"subscriber_id": LINES},
    "tickets": {"subscriber_id": LINES},
    "rival_calls": {"subscriber_id": LINES},
    "line_records": {"subscriber_id": LINES, "partner_id": LINES},
}


def warehouse_key_audit(t: Tables) -> DataFrame:
    """Rows, repeats, missing keys and keys without a master row, per table and key column.

    Rows are counted per key before they meet the masters, so a key with a
    large share of a table is one row there.
    """
    names = t.spark.createDataFrame([(n, c) for n, cols in KEYS.items() for c in cols], "table_name string, column_name string")
    uses = []
    for name, cols in KEYS.items():
        each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("master"), F.col(c).alias("key"))
                                   for c, m in cols.items()]))
        uses.append(t.get(name).select(F.lit(name).alias("table_name"), each.alias("use")).select("table_name", "use.*"))
    counted = (reduce(DataFrame.unionAll, uses).groupBy("table_name", "column_name", "master", "key")
               .agg(F.count(F.lit(1)).alias("n")))
    masters = sorted({m for cols in KEYS.values() for m in cols.values()})
    known = reduce(DataFrame.unionAll, [
        t.get(m.split(".")[0]).select(F.lit(m).alias("master"), F.col(m.split(".")[1]).alias("key")) for m in masters])
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    keys = (counted.join(known.distinct().withColumn("known", F.lit(True)), ["master", "key"], "left")
            .groupBy("table_name", "column_name")
            .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_rows"),
                 F.count("key").alias("keys"), F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"),
                 F.count_if(orphan).alias("orphan_keys")))
    repeats = reduce(DataFrame.unionAll, [
        t.get(name).groupBy(*t.get(name).columns).agg(F.count(F.lit(1)).alias("_copies"))
        .agg(F.sum(F.col("_copies") - 1).alias("repeated_rows")).select(F.lit(name).alias("table_name"), "repeated_rows")
        for name in KEYS])
    numbers = ["rows", "repeated_rows", "null_rows", "keys", "orphan_rows", "orphan_keys"]
    return (names.join(keys, ["table_name", "column_name"], "left").join(repeats, "table_name", "left")
            .select("table_name", "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers]))


def warehouse_key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_key_audit(Tables(spark, root))


WAREHOUSE_KEY_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{name}', '{c}', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})),
  count(*) FILTER ({c} IS NULL), count(DISTINCT {c}),
  count(*) FILTER ({c} IS NOT NULL AND m.key IS NULL), count(DISTINCT {c}) FILTER (m.key IS NULL)
FROM {name} t LEFT JOIN (SELECT DISTINCT {m.split('.')[1]} AS key FROM {m.split('.')[0]}) m ON m.key = t.{c}
""" for name, cols in KEYS.items() for c, m in cols.items())
