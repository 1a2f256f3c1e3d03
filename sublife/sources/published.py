"""Tables that several runs may write at once while others read them.

A table is a folder of slices, such as one scored day, and each slice a folder of
versions.  A run writes its rows aside and publishes them with one rename, so
readers see a slice whole or not at all, and runs never share a folder while they
write.  The newest version of a slice counts.  Earlier ones stay for those who
are reading them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A slice that replaces all others written before it.
WHOLE = "all"


def files_at(path: str):
    """The file system of ``path`` and its path type."""
    context = SparkSession.active().sparkContext
    at = context._jvm.org.apache.hadoop.fs.Path
    return at(path).getFileSystem(context._jsc.hadoopConfiguration()), at


def new_version() -> str:
    """A folder name that sorts after all earlier ones and is never used twice."""
    return f"{time.time_ns()}-{uuid.uuid4().hex}"


def promote(staged: str, folder: str, version: str) -> str:
    """Make a complete folder visible as the newest version in ``folder``."""
    files, at = files_at(folder)
    files.mkdirs(at(folder))
    if not files.rename(at(staged), at(f"{folder}/{version}")):
        raise OSError(f"cannot publish {folder}")
    return f"{folder}/{version}"


def publish(df: DataFrame, path: str, name: str = WHOLE) -> None:
    """Write ``df`` as the newest version of one slice."""
    version = new_version()
    staged = f"{path}/_incomplete/{version}"
    df.write.parquet(staged)
    promote(staged, f"{path}/{name}", version)


def publish_each(df: DataFrame, path: str, name: Column, names: Sequence[str]) -> None:
    """Write the rows of several slices in one pass, then publish one after the other.

    ``name`` gives each row's slice and ``names`` all slices written; those without rows become empty.
    """
    version = new_version()
    staged = f"{path}/_incomplete/{version}"
    number = F.array_position(F.array(*map(F.lit, names)), name)
    df.withColumn("_slice", number).hint("rebalance", "_slice").write.partitionBy("_slice").parquet(staged)
    files, at = files_at(path)
    for number, each in enumerate(names, 1):
        part = f"{staged}/_slice={number}"
        files.mkdirs(at(part))
        promote(part, f"{path}/{each}", version)


def published(path: str) -> dict[str, str]:
    """The folder with the newest version of every slice."""
    files, at = files_at(path)
    if not files.exists(at(path)):
        return {}
    newest = {}
    for folder in files.listStatus(at(path)):
        name = folder.getPath().getName()
        if not name.startswith("_"):
            versions = [v.getPath().getName() for v in files.listStatus(folder.getPath())]
            if versions:
                newest[name] = max(versions)
    whole = newest.get(WHOLE, "")
    return {name: f"{path}/{name}/{version}" for name, version in newest.items() if name == WHOLE or version > whole}


def read_published(spark: SparkSession, path: str, schema, names: Iterable[str] | None = None) -> DataFrame:
    """The newest version of the named slices, or of all; slices never written have no rows."""
    found = published(path)
    folders = [found[n] for n in (found if names is None else names) if n in found]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
