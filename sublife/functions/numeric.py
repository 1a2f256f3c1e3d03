"""Numeric expressions: ratios, bands, unit conversions, arg-max labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1024 * 1024
BYTES_PER_GB = 10 ** 9


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_pct(x, y) -> Column:
    """100 * x / y, or 0 when it cannot be computed (y zero or null)."""
    return F.coalesce(F.try_divide(F.lit(100.0) * _c(x).cast("double"), _c(y).cast("double")),
                      F.lit(0.0))


def ratio_or_zero(x, y) -> Column:
    return F.coalesce(F.try_divide(_c(x).cast("double"), _c(y).cast("double")), F.lit(0.0))


def band(c, edges: Sequence[float], labels: Sequence[str], closed: str = "left",
         below: str | None = None) -> Column:
    """Label of the numeric range holding ``c``.

    ``labels`` has one entry per interval above the first edge, the last being
    open-ended: with edges e0..en there are n+1 labels for [e0,e1) ... [en,inf)
    (``closed='left'``) or (e0,e1] ... (en,inf) (``closed='right'``).  Values
    below the first edge get ``below``; null stays null.
    """
    v = _c(c)
    if len(labels) != len(edges):
        raise ValueError("need one label per edge (the last band is open-ended)")
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    first = edges[0]
    expr = expr.when((v < first) if closed == "left" else (v <= first), F.lit(below))
    for i, lab in enumerate(labels):
        hi = edges[i + 1] if i + 1 < len(edges) else None
        if hi is None:
            expr = expr.otherwise(F.lit(lab))
        else:
            cond = (v < hi) if closed == "left" else (v <= hi)
            expr = expr.when(cond, F.lit(lab))
    return expr


def remaining_band(pre_balance, charge) -> Column:
    """Share of an expired balance that was charged, as a band.

    share = charge / -pre_balance (exact decimals): exactly 1 is '100%'
    (the balance went unused), [0.95, 1) '95-100%', [0.5, 0.95) '50-95%',
    [0.2, 0.5) '20-50%', [0.01, 0.2) '1-20%', (0, 0.01) '0-1%', exactly 0 '0%'.
    """
    share = F.try_divide(_c(charge), -_c(pre_balance))
    return (F.when(share.isNull(), F.lit(None).cast("string"))
            .when(share == 1, "100%")
            .when(share >= 0.95, "95-100%")
            .when(share >= 0.5, "50-95%")
            .when(share >= 0.2, "20-50%")
            .when(share >= 0.01, "1-20%")
            .when(share > 0, "0-1%")
            .when(share == 0, "0%")
            .otherwise(F.lit(None).cast("string")))


def balance_band(amount) -> Column:
    """Size band of a stored (negative) balance; zero or positive gives null."""
    v = -_c(amount)
    return (F.when(v.isNull() | (v <= 0), F.lit(None).cast("string"))
            .when(v <= 1000, "(0-1000]")
            .when(v <= 5000, "(1000-5000]")
            .when(v <= 10000, "(5000-10000]")
            .otherwise(">10000"))


def argmax_label(cols: Sequence[tuple[str, Column]], floor: float,
                 default: str) -> Column:
    """Name of the largest of ``cols`` if it reaches ``floor``, else ``default``.

    Ties go to the earlier entry.  A null value counts as 0.
    """
    vals = [(name, F.coalesce(_c(c), F.lit(0.0))) for name, c in cols]
    top = F.greatest(*[v for _, v in vals])
    expr = F.when(top < F.lit(floor), F.lit(default))
    for name, v in vals:
        expr = expr.when(v == top, F.lit(name))
    return expr.otherwise(F.lit(default))


def to_mb(c) -> Column:
    return _c(c).cast("double") / BYTES_PER_MB


def to_gb_decimal(c, scale: int = 2) -> Column:
    """Bytes as gigabytes, rounded half away from zero on exact decimals."""
    return F.round(_c(c).cast("decimal(38,0)") / F.lit(BYTES_PER_GB).cast("decimal(38,0)"), scale)


def bround_pct(p) -> Column:
    """round(100 * p) with halves to even, as an int (0.125 -> 12)."""
    return F.bround(_c(p) * 100, 0).cast("int")
