"""Stored tables and named views.

A *table* is a folder under the store root that holds one Parquet folder for
each version. Replacing a table adds a version, which counts from the moment
its marker file exists; readers take the newest one. So a reader sees the old
rows or the new ones, frames read before a replacement keep working, and jobs
may replace a table at the same time: the write that began last stays. Dropping
a table adds a version without rows or columns.

Nothing stored is ever deleted here. `superseded_versions` lists the folders
that can go once no job reads them any more. A folder without the table marker
was not written by this library and is never written to.

A *view* is a session temp view: a named lazy plan, with no data copied.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowmart.session import store_path


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table (`<tables_dir>/<name>.parquet`)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table as it is: every column and row."""
    return spark.read.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


TABLE_MARKER = "_FLOWMART_TABLE"
DROPPED_MARKER = "_FLOWMART_DROPPED"
VERSION_PREFIX = "version-"


class NotAFlowmartTable(IOError):
    """A folder that this library did not write is in the way."""


def _touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    fs.create(jpath, True).close()


def is_table(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a table this library wrote (it carries the marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/{TABLE_MARKER}")


def _new_version(spark: SparkSession, path: str) -> str:
    """The folder for a table's next version; the table's own folder is made if missing."""
    if not is_table(spark, path):
        if path_exists(spark, path):
            raise NotAFlowmartTable(f"{path} was not written by flowmart; not replacing it")
        _touch(spark, f"{path.rstrip('/')}/{TABLE_MARKER}")
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex}"


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of the table at `path`, oldest first."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    folders = [f"{path.rstrip('/')}/{name}" for name in sorted(names) if name.startswith(VERSION_PREFIX)]
    return [f for f in folders if path_exists(spark, f"{f}/{TABLE_MARKER}")]


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table at `path` that a newer version has replaced, oldest first."""
    return _versions(spark, path)[:-1]


def drop_table(spark: SparkSession, path: str) -> None:
    """Let the table at `path` count as missing until it is written again; a missing path is fine.

    Raises `NotAFlowmartTable` for a folder without the table marker.
    """
    if path_exists(spark, path):
        version = _new_version(spark, path)
        _touch(spark, f"{version}/{DROPPED_MARKER}")
        _touch(spark, f"{version}/{TABLE_MARKER}")


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let `write` fill the folder of a new version at `path`, which counts once that is done; returns the folder."""
    version = _new_version(spark, path)
    try:
        write(version)
    except Exception:
        fs, jpath = _hadoop_fs(spark, version)
        fs.delete(jpath, True)
        raise
    _touch(spark, f"{version}/{TABLE_MARKER}")
    return version


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version at `path`, None if there is none."""
    return (_versions(spark, path) or [None])[-1]


def write_table_at(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Fully replace the table at `path` with `df`; returns the folder of the version written.

    Readers see the new version once all of it is written. Missing parent
    folders are created. Raises `NotAFlowmartTable` (before writing anything)
    when `path` holds a folder this library did not write.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return write_version(df.sparkSession, path, writer.parquet)


def read_table_at(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest version of the table at `path`."""
    versions = _versions(spark, path)
    if not versions or path_exists(spark, f"{versions[-1]}/{DROPPED_MARKER}"):
        raise FileNotFoundError(f"no table is stored at {path}")
    return spark.read.parquet(versions[-1])


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Store `df` as the named table under the store root, replacing it."""
    return write_table_at(df, store_path(df.sparkSession, name), partition_by)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a named table written by `write_table`."""
    return read_table_at(spark, store_path(spark, name))


def replaced_table(df: DataFrame, name: str) -> DataFrame:
    """Store `df` as the named table and read back these very rows, whoever replaces it next."""
    return df.sparkSession.read.parquet(write_table(df, name))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish `df` as a named lazy view and return the view as read by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
