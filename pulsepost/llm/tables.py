"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsepost.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared root and read it back.

    Later steps start from the files, not from the work behind them, and Spark
    knows their size when it chooses a join.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, for explicit repartitioning."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def columns(df: DataFrame) -> list[Column]:
    """All columns of ``df`` in order, whatever characters their names hold."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]
