"""Tables kept as whole snapshots, so that a new version never destroys the one it is made from.

A table is a folder with one Parquet folder for each version. Writing a version
leaves earlier ones alone, and readers take the newest one that is complete, so a
job that fails half-way changes nothing. Old versions stay until the table's owner
removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsepost.sources.folders import read_folder


def _versions(spark: SparkSession, path: str, file: str = "") -> list[int]:
    """The numbers of the versions under ``path``, in order; with ``file``, of those that hold such a file."""
    wanted = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*")
    files = wanted.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in files.globStatus(wanted) or []]
    held = [f for f in folders if not file or files.exists(spark._jvm.org.apache.hadoop.fs.Path(f, file))]
    return sorted(int(f.getName().split("=")[1]) for f in held)


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None before the first one."""
    complete = _versions(spark, path, "_SUCCESS")
    return read_folder(spark, f"{path}/version={complete[-1]}", schema) if complete else None


def write_snapshot(df: DataFrame, path: str) -> None:
    """Make ``df``, which may read the current version, the next version of the table at ``path``.

    What a failed job left behind is skipped, not overwritten. If two jobs write the
    same version at once, one of them fails.
    """
    number = max(_versions(df.sparkSession, path), default=0) + 1
    df.write.mode("error").parquet(f"{path}/version={number}")
