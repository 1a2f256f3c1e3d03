"""Hand-made rows for small tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sublife.sources.schemas import SCHEMAS


def make(spark, table: str, rows: list[dict]):
    """A DataFrame with ``table``'s declared schema; absent fields are null."""
    schema = SCHEMAS[table]
    data = [tuple(_conv(r.get(f.name), f.dataType.simpleString()) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def _conv(v, typ: str):
    if v is None:
        return None
    if typ.startswith("decimal"):
        return Decimal(str(v))
    if typ == "timestamp_ntz" and isinstance(v, str):
        return dt.datetime.fromisoformat(v)
    if typ == "date" and isinstance(v, str):
        return dt.date.fromisoformat(v)
    return v


def empty(spark, table: str):
    return make(spark, table, [])
