"""Relational tables through JDBC: whole or range-partitioned scans, replace and append.

Connection settings always come from the caller. String comparisons are not
pushed down by default, as some databases store strings as CLOBs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table, optionally in ``num_partitions`` parallel ranges of ``partition_column``.

    Bounds only shape the ranges: the first and last ranges are open-ended,
    so rows outside the bounds are still read, each exactly once.
    """
    props = dict(properties)
    if partition_column is None:
        return spark.read.jdbc(url=url, table=table, properties=props)
    return spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace the table's rows with ``df`` (drop and create)."""
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=properties)


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    df.write.jdbc(url=url, table=table, mode="append", properties=properties)
