"""Per-key row selection and numbering.

``latest`` and ``earliest`` are written as one aggregate of a struct instead
of a ``row_number`` window: the aggregate is combined map-side, so a key that
holds a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs) -> list[Column]:
    if isinstance(xs, (str, Column)):
        xs = [xs]
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def latest(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column | str],
           payload: Sequence[str] | None = None, earliest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` holds ascending sort expressions compared left to right (negate
    a numeric column, or pass a rank expression, to flip a direction).  With
    ``earliest`` the smallest tuple wins.  Output columns: the keys and
    ``payload`` (default: every other column).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    order_cols = _cols(order)
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(p).alias(p) for p in payload])
    agg = F.min(packed) if earliest else F.max(packed)
    return (df.groupBy(*keys).agg(agg.alias("_best"))
            .select(*keys, *[F.col("_best")[p].alias(p) for p in payload]))


def earliest(df: DataFrame, keys, order, payload=None) -> DataFrame:
    return latest(df, keys, order, payload, earliest=True)


def ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
            name: str = "rank") -> DataFrame:
    """Sequence number of each row within its key under a total order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def nth(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
        ranks: Sequence[int]) -> DataFrame:
    """Rows whose position within the key is one of ``ranks`` (1 = first)."""
    return ordinal(df, keys, order, "_rn").where(F.col("_rn").isin(list(ranks)))


def group_size(df: DataFrame, keys: Sequence[str], name: str = "group_rows") -> DataFrame:
    """Rows per key on every row, as an aggregate joined back (skew-safe)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, list(keys), "inner")


def assign_batches(df: DataFrame, order: Sequence[str], size: int = 90000,
                   max_batches: int | None = None, row_col: str = "row_no",
                   batch_col: str = "batch") -> DataFrame:
    """Consecutive fixed-size batches over a total order, without a single-task sort.

    Rows are range-partitioned on the (unique) ordering key and sorted within
    each range; the ranged data is checkpointed so its partitions are fixed.
    Each row's local position comes from ``monotonically_increasing_id`` and a
    per-range count table (one row per range, hence broadcast-safe) supplies
    each range's offset: global row number = offset + local position.
    """
    from ..session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    order_cols = [F.col(c) for c in order]
    ranged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .checkpoint(eager=True))
    span = F.lit(1 << 33)
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.floor(F.col("_mid") / span))
              .withColumn("_local", F.col("_mid") - F.col("_part") * span + 1))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = (tagged.join(F.broadcast(offsets), "_part")
                .withColumn(row_col, (F.col("_offset") + F.col("_local")).cast("long")))
    batch = (F.floor((F.col(row_col) - 1) / size) + 1).cast("int")
    if max_batches is not None:
        batch = F.least(batch, F.lit(max_batches))
    return numbered.withColumn(batch_col, batch).drop("_mid", "_part", "_local", "_offset")
