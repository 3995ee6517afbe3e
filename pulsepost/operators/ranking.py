"""Places within groups, for groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsepost.session import shared_root


def with_place(df: DataFrame, group: str, order: list[Column], out: str) -> DataFrame:
    """Add each row's place in its ``group``, from 1, in the order of ``order``.

    A window over the group would sort all of it in one task. Here all rows are sorted
    in ranges, which split large groups, and a row's place is that in its range plus the
    number of the group's rows in earlier ranges. The sorted rows are checkpointed,
    because ranges can be cut elsewhere when a lost one is computed again.
    """
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    ranged = ranged.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_at")).checkpoint()
    # One row for each range and one more for each group that begins within a range.
    parts = ranged.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_of")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_group", "_of", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_at") - F.col("_first") + F.col("_before") + 1
    found = ranged.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
    return found.select(*df.columns, place.alias(out))
