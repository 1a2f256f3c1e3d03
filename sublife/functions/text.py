"""Text expressions: number clean-up and carrier-name standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard carrier names, in match order: the first whose normalised form
# starts a normalised raw name wins; anything else is OTRO.
CARRIERS = ["HALO MOVIL", "ORBE", "CUMBRE", "RAYO", "VIENTO", "PUNTO CEL", "ALTO"]
HOME_CARRIER = "HALO MOVIL"
OTHER_CARRIER = "OTRO"

# Accented capitals and their plain letters (upper-case text only).
_ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ"
_PLAIN = "AAAAAEEEEIIIIOOOOOUUUUNC"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: Column | str) -> Column:
    """Upper-case text with accents removed."""
    return F.translate(F.upper(_c(c)), _ACCENTED, _PLAIN)


def squash(c: Column | str) -> Column:
    """Trim, upper-case, drop accents and every space: the carrier match form."""
    return F.regexp_replace(fold_accents(F.trim(_c(c))), r"\s", "")


def _squash_text(s: str) -> str:
    return "".join(s.upper().split())


def standard_carrier(c: Column | str, carriers: list[str] | None = None,
                     other: str = OTHER_CARRIER) -> Column:
    """Standard carrier name of a raw spelling; null stays null."""
    raw = _c(c)
    key = squash(raw)
    expr = None
    for name in carriers or CARRIERS:
        cond = key.startswith(F.lit(_squash_text(name)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(raw.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(other)))


def clean_msisdn(c: Column | str) -> Column:
    """Trimmed number without a leading two-digit ``57`` dialling prefix.

    The prefix is removed only from 12-character values, so a 10-digit
    number that happens to start with 57 is kept.
    """
    t = F.trim(_c(c))
    return F.when((F.length(t) == 12) & t.startswith("57"), F.substring(t, 3, 10)).otherwise(t)


def digits_msisdn(c: Column | str) -> Column:
    """Digits only, then the dialling prefix rule of ``clean_msisdn``."""
    return clean_msisdn(F.regexp_replace(_c(c), r"[^0-9]", ""))


def strip_prefix(c: Column | str, prefix: str = "57", length: int = 12) -> Column:
    t = _c(c)
    return F.when((F.length(t) == length) & t.startswith(prefix),
                  F.substring(t, len(prefix) + 1, length)).otherwise(t)


def clean_upper(c: Column | str) -> Column:
    """Trimmed upper-case text (accents kept)."""
    return F.upper(F.trim(_c(c)))


def blank_to_null(c: Column | str) -> Column:
    """Empty or all-space text becomes null; other text is kept as stored."""
    c = _c(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)
