"""Calendar arithmetic: day and month keys, period shifts, fractional days.

Periods are integer ``YYYYMM`` month labels.  Arithmetic on them always goes
through real calendar months (202312 + 1 = 202401), never integer addition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


# ---- driver-side helpers for literal parameters -------------------------

def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def period_of(d) -> int:
    d = as_date(d)
    return d.year * 100 + d.month


def add_periods(period: int, n: int) -> int:
    y, m = divmod(period, 100)
    idx = y * 12 + (m - 1) + n
    return (idx // 12) * 100 + idx % 12 + 1


def period_start(period: int) -> dt.date:
    return dt.date(period // 100, period % 100, 1)


def period_end(period: int) -> dt.date:
    nxt = period_start(add_periods(period, 1))
    return nxt - dt.timedelta(days=1)


def shift_day(d, n: int) -> dt.date:
    return as_date(d) + dt.timedelta(days=n)


def midnight(d) -> dt.datetime:
    d = as_date(d)
    return dt.datetime(d.year, d.month, d.day)


def periods_between(first: int, last: int) -> list[int]:
    out, p = [], first
    while p <= last:
        out.append(p)
        p = add_periods(p, 1)
    return out


# ---- column expressions --------------------------------------------------

def month_key(c: Column | str) -> Column:
    """YYYYMM integer of a date or timestamp column."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 100 + F.month(c)).cast("int")


def day_key(c: Column | str) -> Column:
    """YYYYMMDD integer of a date or timestamp column."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def from_day_key(c: Column | str) -> Column:
    """Date from a YYYYMMDD integer or text key; null when malformed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(c.cast("string"), F.lit("yyyyMMdd")).cast("date")


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(c, F.lit(fmt)).cast("date")


def period_col_start(c: Column | str) -> Column:
    """First day of the month named by a YYYYMM column."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_date((c / 100).cast("int"), (c % 100).cast("int"), F.lit(1))


def shift_period_col(c: Column | str, n: int | Column) -> Column:
    """YYYYMM column moved by ``n`` calendar months."""
    n = F.lit(n) if isinstance(n, int) else n
    return month_key(F.add_months(period_col_start(c), n))


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from period ``earlier`` to period ``later``."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((later / 100).cast("int") * 12 + later % 100
            - (earlier / 100).cast("int") * 12 - earlier % 100).cast("int")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days ``later - earlier`` (timestamps to the microsecond)."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / MICROS_PER_DAY


def shift_days(c: Column | str, n: int | Column) -> Column:
    """Timestamp plus ``n`` days (``n`` a constant or a column)."""
    c = F.col(c) if isinstance(c, str) else c
    n = F.lit(n) if isinstance(n, int) else n
    return F.timestamp_add("DAY", n, c)


def ts_lit(d) -> Column:
    """Timestamp literal (no time zone) at midnight of a day."""
    return F.lit(midnight(d).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(d) -> Column:
    return F.lit(as_date(d)).cast("date")
