"""Versioned parquet tables for jobs that merge, replace or append rows.

A store lives in a root folder as versions ``v=000000000007-<run>``. One
version holds one or more tables (sub-folders) and is committed by a final
``_commit`` marker, written by a Spark job after every table of the version
is written. A version without the marker is an abandoned attempt and is
ignored, so a load of several tables is all or nothing.

Two ways to read a store:

* ``read_version`` -- one version (by default the latest), for stores where
  every version is a complete snapshot (merges and replacements).
* ``read_log`` -- the union of all committed versions, for append-only
  stores where every version is one appended batch.

Committing a version that is already committed is skipped, which makes every
write idempotent under retries and restarts. Nothing is ever deleted, so a
reader never loses the files it is reading. A store expects one writer at a
time; readers may run alongside it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d{12})-[0-9a-f]+$")
_MARKER = "_commit"
DATA = "data"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed versions of a store, as version -> folder."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if not (m and status.isDirectory()):
            continue
        path = f"{root.rstrip('/')}/{name}"
        if not _exists(spark, f"{path}/{_MARKER}/_SUCCESS"):
            continue
        version = int(m.group(1))
        if version not in found or path < found[version]:
            found[version] = path
    return found


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return max(versions) if versions else None


def next_version(spark: SparkSession, root: str) -> int:
    current = latest_version(spark, root)
    return 1 if current is None else current + 1


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_version(spark: SparkSession, root: str, schema: StructType, table: str = DATA,
                 version: int | None = None) -> DataFrame:
    """One table of one committed version (default: the latest); an empty
    table if there is none."""
    versions = committed_versions(spark, root)
    if version is None and versions:
        version = max(versions)
    if version is None or version not in versions:
        return spark.createDataFrame([], schema)
    return _read(spark, f"{versions[version]}/{table}", schema)


def read_log(spark: SparkSession, root: str, schema: StructType, table: str = DATA) -> DataFrame:
    """The union of one table over all committed versions."""
    paths = [f"{p}/{table}" for _, p in sorted(committed_versions(spark, root).items())]
    paths = [p for p in paths if _exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def commit_files(spark: SparkSession, root: str, version: int,
                 write: Callable[[str], None]) -> str | None:
    """Lets ``write`` fill a new version folder, then commits it. Returns the
    folder, or None without writing if the version is already committed."""
    if version in committed_versions(spark, root):
        return None
    path = f"{root.rstrip('/')}/v={version:012d}-{uuid.uuid4().hex[:8]}"
    write(path)
    spark.createDataFrame([(version,)], "version long").coalesce(1).write.parquet(
        f"{path}/{_MARKER}")
    return path


def commit_version(spark: SparkSession, root: str, version: int,
                   tables: dict[str, DataFrame],
                   partition_by: dict[str, tuple[str, ...]] | None = None) -> bool:
    """Writes the tables as one version, in the given order, then commits it.
    Returns False without writing if the version is already committed."""
    def write(path: str) -> None:
        for name, df in tables.items():
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{path}/{name}")

    return commit_files(spark, root, version, write) is not None
