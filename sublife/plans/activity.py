"""Daily series of the active base, kept up to date from stored daily results.

Each run stores the lines with traffic on the days that it read.  The next run
compares a fingerprint of every day in the traffic tables with the one stored, so it
reads in full only days that are new or were corrected by late rows, and renews
only the part of the series that they touch.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_lit, shift_day
from ..session import table_path
from ..sources.published import new_version, publish, read_published
from ..sources.tables import Tables

SPANS = (1, 7, 30)
LONGEST = max(SPANS)
DAY_SCHEMA = "day date, service string, subscriber_id long, active boolean, bytes long"
#: Every day's fingerprint, and the run that stored its lines.
MARK_SCHEMA = "day date, mark string, run string"
SERIES_SCHEMA = "day date, service string, active_1 long, active_7 long, active_30 long, bytes long"


def fingerprints(data: DataFrame, voice: DataFrame) -> DataFrame:
    """(day, mark) of every day with traffic rows; any change to the rows changes the mark."""
    rows = (data.select("day", F.xxhash64("service", "subscriber_id", "total_bytes").alias("h"))
            .union(voice.select("day", F.xxhash64("service", "subscriber_id", F.col("calls") > 0))))
    return rows.where("day IS NOT NULL").groupBy("day").agg(
        F.concat_ws(".", F.count(F.lit(1)), F.sum(F.col("h").cast("decimal(38,0)"))).alias("mark"))


def lines_of_days(data: DataFrame, voice: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each line's traffic on the given days: whether it was active, and the bytes of all its rows."""
    wanted = F.col("day").isin([date_lit(d) for d in days])
    rows = (data.where(wanted).select("day", "service", "subscriber_id", (F.col("total_bytes") > 0).alias("active"),
                                      F.col("total_bytes").alias("bytes"))
            .union(voice.where(wanted).select("day", "service", "subscriber_id", F.col("calls") > 0, F.lit(0).cast("long"))))
    return rows.groupBy("day", "service", "subscriber_id").agg(F.max("active").alias("active"), F.sum("bytes").alias("bytes"))


def active_series(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Active lines in 1, 7 and 30 days, and the bytes of 30 days, for each service and day of [first, last].

    ``lines`` reaches back ``LONGEST - 1`` days before ``first``.  An active day
    counts until its span ends or the line's next active day begins, so the counts
    are running totals of beginnings and ends: no day is copied into its windows.
    """
    following = F.lead("day").over(Window.partitionBy("service", "subscriber_id").orderBy("day"))
    spans = lines.where("active").select("service", "day", following.alias("following"))
    changes = F.array(*(F.struct(F.lit(f"active_{n}").alias("what"), at.alias("day"), F.lit(step).cast("long").alias("step"))
                        for n in SPANS for at, step in ((F.col("day"), 1), (F.least(F.date_add("day", n), "following"), -1))))
    traffic = F.array(*(F.struct(F.lit("bytes").alias("what"), at.alias("day"), (F.lit(sign) * F.col("bytes")).alias("step"))
                        for at, sign in ((F.col("day"), 1), (F.date_add("day", LONGEST), -1))))
    steps = (spans.select("service", F.inline(changes))
             .union(lines.groupBy("service", "day").agg(F.sum("bytes").alias("bytes")).select("service", F.inline(traffic)))
             .groupBy("service", "day").pivot("what", ["active_1", "active_7", "active_30", "bytes"]).agg(F.sum("step")))
    start = shift_day(first, 1 - LONGEST)
    grid = steps.select("service").distinct().select("service", F.explode(F.sequence(date_lit(start), date_lit(last))).alias("day"))
    so_far = Window.partitionBy("service").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = (F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("long").alias(c) for c in ("active_1", "active_7", "active_30", "bytes"))
    return grid.join(steps, ["service", "day"], "left").select("day", "service", *totals).where(F.col("day") >= date_lit(first))


def update_active_base(data: DataFrame, voice: DataFrame, path: str) -> DataFrame:
    """Bring the series stored under ``path`` up to date with the traffic tables and return it."""
    spark = data.sparkSession
    known = read_published(spark, f"{path}/marks", MARK_SCHEMA).withColumnRenamed("mark", "known")
    # The calendar bounds this list, not the traffic.
    marks = fingerprints(data, voice).join(known, "day", "full").select("day", "mark", "known", "run").collect()
    changed = sorted(r["day"] for r in marks if r["mark"] != r["known"])
    if changed:
        run = new_version()
        publish(lines_of_days(data, voice, changed), f"{path}/days", run)
        marks = [(r["day"], r["mark"], run if r["mark"] != r["known"] else r["run"]) for r in marks if r["mark"]]
        first, last = changed[0], shift_day(changed[-1], LONGEST - 1)
        runs = defaultdict(list)
        for day, _, written in marks:
            if shift_day(first, 1 - LONGEST) <= day <= last:
                runs[written].append(date_lit(day))
        lines = reduce(DataFrame.union, (read_published(spark, f"{path}/days", DAY_SCHEMA, [written]).where(F.col("day").isin(days))
                                         for written, days in runs.items()), spark.createDataFrame([], DAY_SCHEMA))
        old = read_published(spark, f"{path}/series", SERIES_SCHEMA).where(~F.col("day").between(date_lit(first), date_lit(last)))
        publish(old.unionByName(active_series(lines, first, last)).coalesce(1), f"{path}/series")
        publish(spark.createDataFrame(marks, MARK_SCHEMA).coalesce(1), f"{path}/marks")
    series = read_published(spark, f"{path}/series", SERIES_SCHEMA)
    # Days without traffic have rows too, from the first active day to the last one.
    span = series.where("active_1 > 0").agg(F.min("day").alias("low"), F.max("day").alias("high"), F.collect_set("service").alias("services"))
    grid = (span.where("low IS NOT NULL").select(F.explode(F.sequence("low", "high")).alias("day"), "services")
            .select("day", F.explode("services").alias("service")))
    return grid.join(series, ["day", "service"], "left").select(
        "day", "service", *(F.coalesce(f"active_{n}", F.lit(0)).cast("long").alias(f"active_{n}") for n in SPANS),
        (F.coalesce("bytes", F.lit(0)) / 1048576).alias("mb_30"))


def active_base_daily_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return update_active_base(t.data_daily, t.voice_daily, table_path(spark, t.own_name("active_base"), out_dir))


ACTIVE_BASE_DAILY_SQL = """
WITH a AS (SELECT DISTINCT day, service, subscriber_id FROM (
    SELECT day, service, subscriber_id FROM data_daily WHERE total_bytes > 0
    UNION ALL SELECT day, service, subscriber_id FROM voice_daily WHERE calls > 0) WHERE day IS NOT NULL),
g AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM a), (SELECT max(day) FROM a), INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT g.day, service FROM g, (SELECT DISTINCT service FROM a)),
n AS (SELECT s.day, s.service, count(DISTINCT subscriber_id) FILTER (a.day = s.day) AS active_1,
    count(DISTINCT subscriber_id) FILTER (a.day > s.day - 7) AS active_7, count(DISTINCT subscriber_id) AS active_30
  FROM s LEFT JOIN a ON a.service = s.service AND a.day BETWEEN s.day - 29 AND s.day GROUP BY 1, 2),
b AS (SELECT day, service, sum(total_bytes) AS bytes FROM data_daily GROUP BY 1, 2)
SELECT n.day, n.service, active_1, active_7, active_30, coalesce(sum(bytes), 0) / 1048576.0
FROM n LEFT JOIN b ON b.service = n.service AND b.day BETWEEN n.day - 29 AND n.day GROUP BY ALL
"""
