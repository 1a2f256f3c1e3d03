"""Delimited extracts in and out, and table writes that are safe to rerun.

Writes go through Spark's parallel writers.  ``overwrite_partitions`` uses
dynamic partition overwrite, so rerunning a day or a period replaces exactly
that slice and never appends a second copy.  Tables that are appended to or
refreshed whole are published (see ``published``), which parallel runs can do at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .published import publish, read_published
from .tables import check_schema


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                         written: Column | None = None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` partitioned by ``partition_cols``.

    With ``written`` (the slices this run produces) only the partitions
    present in ``df`` are replaced (dynamic partition overwrite) and the
    result is read back restricted to them; without it the whole table is
    replaced.  The read-back has ``df``'s schema and column order.
    """
    mode = "dynamic" if written is not None else "static"
    (df.write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(*partition_cols).format(fmt).save(path))
    back = df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*df.columns)
    return back.where(written) if written is not None else back


def append_table(df: DataFrame, path: str) -> None:
    """Add rows to a published table; any number of runs may append at once."""
    publish(df, path, uuid.uuid4().hex)


def refresh_table(df: DataFrame, path: str) -> DataFrame:
    """Replace all rows of a published table in one step, then read it back."""
    publish(df, path)
    return read_published(df.sparkSession, path, df.schema)


def write_csv(df: DataFrame, path: str, sep: str = ",", partition_cols: Sequence[str] = (),
              header: bool = True) -> None:
    """Delimited export (comma, semicolon or pipe), optionally one folder per key."""
    w = (df.write.mode("overwrite").option("header", str(header).lower()).option("sep", sep)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.csv(path)


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
             sep: str = ",", index_column: bool = False) -> DataFrame:
    """Delimited files with a header and a declared schema.

    With ``index_column`` the files carry an unnamed leading index column
    (a saved row index), which is read and dropped.  The header of every file
    is checked against the declared columns.
    """
    full = T.StructType(([T.StructField("_index", T.LongType(), True)] if index_column else [])
                        + list(schema.fields))
    df = (spark.read.schema(full).option("header", "true").option("sep", sep)
          .option("mode", "FAILFAST").option("enforceSchema", "false")
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
          .csv(paths if isinstance(paths, str) else list(paths)))
    return df.drop("_index") if index_column else df


def extract_format(spark: SparkSession, path: str, columns: Sequence[str]) -> tuple[str, bool]:
    """(separator, has_index_column) of one delimited extract, from its header line."""
    header = spark.read.text(path).first()[0]
    sep = ";" if header.count(";") > header.count(",") else ","
    first = header.split(sep)[0].strip().strip('"')
    return sep, first != columns[0]


def read_extracts(spark: SparkSession, paths: Sequence[str], schema: T.StructType,
                  source_col: str = "source") -> DataFrame:
    """Stack delimited extracts that differ in separator or leading index column.

    Each file's header decides its separator and whether it carries an
    unnamed index column; files of the same format are read together with
    the declared schema.  ``source`` is the file name without its folder.
    """
    groups: dict[tuple[str, bool], list[str]] = {}
    for p in paths:
        groups.setdefault(extract_format(spark, p, schema.names), []).append(p)
    parts = []
    for (sep, has_index), files in sorted(groups.items()):
        df = read_csv(spark, files, schema, sep, has_index)
        parts.append(df.withColumn(source_col,
                                   F.regexp_extract(F.col("_metadata.file_name"), r"([^/]+)$", 1)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    check_schema(df.schema, declared, what)
    return df
