"""Parquet folders used as tables: replace, append and read back.

These stand where a relational database is not available: a report table
is replaced by overwriting its folder, a series is appended to, and readers
remove replayed rows by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_folder(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_folder(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_folder(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)
