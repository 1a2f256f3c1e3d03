"""Join building blocks: star joins, semi/anti joins, interval and as-of joins.

No join here hints a broadcast of data whose size is not bounded.  Dimension
joins are left to Spark's size check (``spark.sql.autoBroadcastJoinThreshold``
on plan statistics, re-checked at runtime by adaptive execution), which
broadcasts a small dimension and falls back to a sort-merge join beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .windows import latest


def dimension_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                   how: str = "left") -> DataFrame:
    """Attach a key-unique dimension to a fact table (keeps the fact's grain)."""
    return fact.join(dim, on, how)


def enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Left star join of several key-unique dimensions, in order."""
    out = fact
    for dim, on in dims:
        out = dimension_join(out, dim, on, "left")
    return out


def assemble(base: DataFrame, blocks: Sequence[DataFrame], on: str | Sequence[str],
             defaults: dict | None = None) -> DataFrame:
    """Left-join key-unique feature blocks onto a base, then fill defaults.

    Each block must hold at most one row per key, so the base keeps its
    row count; all blocks share the base's key, so Spark can reuse one
    hash partitioning for every join.
    """
    out = base
    for b in blocks:
        out = out.join(b, on, "left")
    return out.fillna(defaults) if defaults else out


def keep_members(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key occurs in ``other`` (``IN (subquery)``)."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(other.select(*keys), keys, "left_semi")


def exclude(df: DataFrame, *lists: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows whose key occurs in none of ``lists`` (``NOT EXISTS``)."""
    keys = [on] if isinstance(on, str) else list(on)
    out = df
    for other in lists:
        out = out.join(other.select(*keys), keys, "left_anti")
    return out


def interval_join(anchors: DataFrame, events: DataFrame, key: str | Sequence[str],
                  lo: Column, hi: Column, event_time: str) -> DataFrame:
    """Events whose time lies in each anchor's [lo, hi] (both ends inclusive).

    An equi-join on the key with a range residual; callers should first bound
    the events to the overall range of the anchors.
    """
    keys = [key] if isinstance(key, str) else list(key)
    j = anchors.join(events, keys)
    return j.where((F.col(event_time) >= lo) & (F.col(event_time) <= hi))


def interval_sums(anchors: DataFrame, events: DataFrame, key: str, time: str, windows: dict[str, tuple[Column, Column]],
                  measures: Sequence[str]) -> DataFrame:
    """Sums of event columns over time ranges [lo, hi) of each anchor, as differences of running totals.

    The total before a moment is that of all earlier days plus the events of its own
    day before it.  Days are summed first, so a busy key brings one row per day
    and its anchors are never paired with its whole history.  ``anchors`` holds
    distinct rows; the result adds ``<window>_<measure>``, null without events.
    """
    edges = F.array(*(F.struct(F.lit(name).alias("_window"), F.lit(sign).alias("_sign"), at.cast("timestamp_ntz").alias("_at"))
                      for name, ends in windows.items() for at, sign in zip(ends, (-1, 1), strict=True)))
    points = anchors.select(key, F.struct(*anchors.columns).alias("_anchor"), F.inline(edges)).withColumn("_day", F.to_date("_at"))
    events = events.select(key, time, *measures)
    days = events.groupBy(key, F.to_date(time).alias("_day")).agg(*(F.sum(m).alias(m) for m in measures))
    days = keep_members(days, anchors, key)
    earlier = Window.partitionBy(key).orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, -1)
    whole = (points.unionByName(days, allowMissingColumns=True).withColumns({m: F.sum(m).over(earlier) for m in measures})
             .where("_anchor IS NOT NULL").select("_anchor", "_window", "_sign", *measures))
    same_day = (points.join(events.withColumn("_day", F.to_date(time)), [key, "_day"])
                .where(F.col(time) < F.col("_at")).select("_anchor", "_window", "_sign", *measures))
    return whole.union(same_day).groupBy("_anchor").agg(
        *(F.sum(F.when(F.col("_window") == name, F.col("_sign") * F.col(m))).alias(f"{name}_{m}")
          for name in windows for m in measures)).select("_anchor.*", *(f"{name}_{m}" for name in windows for m in measures))


def day_bucket_join(anchors: DataFrame, events: DataFrame, key: str, anchor_day: str,
                    event_day: Column, days: int) -> DataFrame:
    """Events on the days anchor_day .. anchor_day + days, as an exact equi-join.

    Each anchor is expanded into its ``days + 1`` calendar days and joined on
    (key, day), so a key with a long history never pairs every anchor with
    every event.
    """
    expanded = anchors.withColumn(
        "_day", F.explode(F.sequence(F.col(anchor_day), F.date_add(F.col(anchor_day), days))))
    ev = events.withColumn("_day", event_day)
    return expanded.join(ev, [key, "_day"]).drop("_day")


def asof_backward(events: DataFrame, key: str | Sequence[str], time_col: str, cutoff: Column,
                  tiebreak: Sequence[str] = (), payload: Sequence[str] | None = None) -> DataFrame:
    """Last event at or before a cutoff per key (a combinable aggregate)."""
    return latest(events.where(F.col(time_col) <= cutoff), key, [time_col, *tiebreak], payload)


def asof_forward(anchors: DataFrame, events: DataFrame, key: str, anchor_time: str,
                 time_col: str, tiebreak: Sequence[str] = (),
                 payload: Sequence[str] = ()) -> DataFrame:
    """First event at or after each anchor, per key.

    Anchors and events are unioned and sorted by (key, time) inside each key's
    partition; a following-rows ``first(ignorenulls)`` picks the next event,
    so no anchor is paired with more than one event.
    """
    keys = [key]
    carried = [time_col, *tiebreak, *payload]
    a = anchors.select(*keys, F.col(anchor_time).alias("_t"), F.lit(0).alias("_is_event"),
                       F.col(anchor_time).alias("_anchor"),
                       *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in carried])
    e = events.select(*keys, F.col(time_col).alias("_t"), F.lit(1).alias("_is_event"),
                      F.lit(None).cast(anchors.schema[anchor_time].dataType).alias("_anchor"),
                      *[F.col(c) for c in carried])
    both = a.unionByName(e)
    order = [F.col("_t"), F.col("_is_event"), *[F.col(c) for c in tiebreak]]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    nxt = F.first(F.when(F.col("_is_event") == 1, F.struct(time_col, *payload)), ignorenulls=True).over(w)
    out = both.withColumn("_next", nxt).where(F.col("_is_event") == 0)
    return out.select(*keys, F.col("_anchor").alias(anchor_time),
                      *[F.col(f"_next.{c}").alias(c) for c in [time_col, *payload]])
