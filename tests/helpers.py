"""Shared helpers: the test-data folder and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from sublife.sources.schemas import SCHEMAS


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_root(sf: str) -> str:
    return os.path.join(data_dir(), sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table under ``root`` as a view."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 4) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def assert_same(spark_df, sql: str, root: str):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got = canon_rows(tuple(r) for r in spark_df.collect())
    con = duck(root)
    want = canon_rows(con.execute(sql).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}")
    return sum(got.values())
