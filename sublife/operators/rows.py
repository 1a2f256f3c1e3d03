"""Row-level building blocks: projection, cohorts, rule-based labels, cleaning.

All are column expressions or narrow transformations, except ``dedupe`` and
``recode_top`` (one shuffle each) and ``sample_rows`` / ``top_k`` (a
per-partition top-k followed by a small merge).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .windows import latest


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, cols: Sequence[str] | None = None, renames: dict | None = None,
            constants: dict | None = None, drop: Sequence[str] = (), upper_headers: bool = False) -> DataFrame:
    """Select, rename, drop and add literal columns; optionally upper-case headers."""
    out = df.select(*cols) if cols else df
    if drop:
        out = out.drop(*drop)
    if renames:
        out = out.withColumnsRenamed(renames)
    if constants:
        out = out.withColumns({k: F.lit(v) for k, v in constants.items()})
    if upper_headers:
        out = out.toDF(*[c.upper() for c in out.columns])
    return out


def cohort(snapshot: DataFrame, period: int | Sequence[int] | None = None, service: str | None = None,
           movements: Sequence[str] | None = None, status: str | None = None,
           movement_types: Sequence[str] | None = None) -> DataFrame:
    """Snapshot rows of a cohort: period(s), service, movements, status, movement types."""
    cond = F.lit(True)
    if period is not None:
        cond = cond & (F.col("period").isin(list(period)) if isinstance(period, (list, tuple))
                       else F.col("period") == period)
    if service is not None:
        cond = cond & (F.col("service") == service)
    if movements is not None:
        cond = cond & F.col("movement").isin(list(movements))
    if status is not None:
        cond = cond & (F.col("status") == status)
    if movement_types is not None:
        cond = cond & F.col("movement_type").isin(list(movement_types))
    return snapshot.where(cond)


def classify(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """First matching rule wins (an ordered CASE WHEN); ``default`` otherwise."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def recode(c, mapping: dict, default=None) -> Column:
    """Code-to-label lookup through a literal map; unmapped codes get ``default``."""
    flat = []
    for k, v in mapping.items():
        flat += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*flat), _c(c))
    return F.coalesce(looked, F.lit(default)) if default is not None else looked


def recode_top(df: DataFrame, col: str, keep: int, other: str = "OTROS", name: str | None = None) -> DataFrame:
    """Keep the ``keep`` most frequent values of ``col`` and pool the rest as ``other``.

    The value counts are one aggregate; only the top values (at most
    ``keep`` rows) are joined back, so the lookup is bounded.
    """
    from pyspark.sql import Window
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col(col).isNotNull())
    top = (counts.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("_n"), F.asc(col))))
           .where(F.col("_r") <= keep).select(F.col(col).alias("_top")))
    out = df.join(F.broadcast(top), df[col] == top["_top"], "left")
    label = F.when(F.col(col).isNull(), F.lit(None)).when(F.col("_top").isNull(), F.lit(other)).otherwise(F.col(col))
    return out.withColumn(name or col, label).drop("_top")


def fill_missing(df: DataFrame, defaults: dict, replace_inf: bool = True,
                 sentinels: dict | None = None) -> DataFrame:
    """Per-column defaults for nulls (and NaN / infinity), and sentinel replacement."""
    out = df
    if sentinels:
        out = out.withColumns({c: F.when(F.col(c).isin(list(vals)), F.lit(None)).otherwise(F.col(c))
                               for c, vals in sentinels.items()})
    if replace_inf:
        dbl = {c for c, t in out.dtypes if t in ("double", "float")}
        out = out.withColumns({c: F.when(F.isnan(c) | (F.abs(F.col(c)) == float("inf")), F.lit(None))
                               .otherwise(F.col(c)) for c in defaults if c in dbl})
    return out.fillna(defaults)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(cols))


def dedupe(df: DataFrame, keys: Sequence[str] | None = None, order: Sequence[Column | str] | None = None) -> DataFrame:
    """Whole-row DISTINCT, or one row per key with a deterministic survivor.

    With ``order`` the survivor is the row with the greatest order tuple (a
    combinable aggregate); without it, exact copies are merged.
    """
    if keys is None:
        return df.distinct()
    if order is None:
        return df.dropDuplicates(list(keys))
    return latest(df, list(keys), list(order), [c for c in df.columns if c not in keys]).select(*df.columns)


def normalize_id(c, to: str = "long") -> Column:
    """Ids stored as text, integers or float-formatted text ('123.0') as one type."""
    text = F.regexp_extract(F.trim(_c(c).cast("string")), r"^(-?\d+)(\.0+)?$", 1)
    cleaned = F.when(text == "", F.lit(None)).otherwise(text)
    return cleaned.try_cast(to) if to != "string" else cleaned


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """``n`` rows chosen by a seeded hash of ``key`` (repeatable, partition-independent)."""
    return (df.withColumn("_r", F.xxhash64(*[F.col(k) for k in key], F.lit(seed)))
            .orderBy("_r", *key).limit(n).drop("_r"))


def sort(df: DataFrame, cols: Sequence[tuple[str, str]]) -> DataFrame:
    """Multi-key order with explicit directions and null placement, e.g. ("x", "desc_nulls_first")."""
    exprs = [getattr(F.col(c), d)() for c, d in cols]
    return df.orderBy(*exprs)


def top_k(df: DataFrame, by: Sequence[Column], k: int) -> DataFrame:
    """Head of a sorted result (planned as a per-partition top-k and a merge)."""
    return df.orderBy(*by).limit(k)


def stack(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; missing columns become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def members(df: DataFrame, role_cols: Sequence[str], name: str = "subscriber_id",
            keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the member columns of a paired offer into one row per member, distinct."""
    out = df.unpivot(list(keep) if keep else [], list(role_cols), "role", name)
    return out.where(F.col(name).isNotNull()).select(*keep, name).distinct()
