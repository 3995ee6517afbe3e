"""Whether accounts come back after their first day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsepost.functions.time import utc_date


def account_retention(posts: DataFrame) -> DataFrame:
    """How many accounts of each first day posted again so many days later.

    ``posts`` has username and event_time; rows without either don't count. Returns
    ``first_day``, ``days_after``, ``n_users`` and ``share``, which is n_users over all
    accounts of that first day. Days are UTC dates. Accounts are shuffled once, each with
    the distinct days it posted on, so a busy account is no larger than a quiet one.
    """
    days = posts.where("username IS NOT NULL AND event_time IS NOT NULL").groupBy("username").agg(F.collect_set(utc_date("event_time")).alias("days"))
    returns = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counted = returns.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("n_users"))
    at_first = F.first("n_users").over(Window.partitionBy("first_day").orderBy("days_after"))
    return counted.withColumn("share", F.col("n_users") / at_first)
