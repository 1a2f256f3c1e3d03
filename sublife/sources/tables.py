"""Validated table reads (full scans, previews, column lists).

Tables live as Parquet under a root folder, one ``<name>.parquet`` path per
table (a file or a partitioned folder).  Reads use the declared schema, so
column pruning and filter pushdown reach the scan, and a source whose columns
or types differ from the declaration fails before any work is done.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source's stored schema differs from its declaration."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def table_location(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def own_name(name: str, root: str) -> str:
    """``name`` with a digest of the tables' location: what is made from one warehouse stays apart from others."""
    return f"{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless names and types agree (nullability aside)."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: stored columns {_shape(found)} differ from declared {_shape(declared)}")


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None, validate: bool = True) -> DataFrame:
    """Full scan of one table with its declared schema (footer-only check)."""
    declared = schema or SCHEMAS[name]
    path = table_location(root, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def preview(spark: SparkSession, root: str, name: str, n: int = 10) -> DataFrame:
    """First ``n`` rows of a table, for inspection."""
    return read_table(spark, root, name).limit(n)


def columns(spark: SparkSession, root: str, name: str) -> list[tuple[str, str]]:
    """Column names and types as declared."""
    return _shape(SCHEMAS[name])


def query(spark: SparkSession, sql: str, root: str | None = None,
          tables: list[str] | None = None, **params) -> DataFrame:
    """Parameterised SQL; named tables under ``root`` become temporary views."""
    if root is not None:
        for t in tables or list(SCHEMAS):
            read_table(spark, root, t).createOrReplaceTempView(t)
    return spark.sql(sql, args=params or None)


class Tables:
    """Lazily opened, validated tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def own_name(self, name: str) -> str:
        return own_name(name, self.root)
