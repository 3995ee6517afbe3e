"""Sketch-based daily figures over English posts.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) keep a fixed-size sketch per group, so a day with a
third of all posts costs the same memory as any other day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.functions.text import code_points
from pulsepost.functions.time import utc_date


def approx_daily_users(posts: DataFrame, rsd: float = 0.01, ts_col: str = "event_time") -> DataFrame:
    """Estimated distinct usernames per UTC day (NULL usernames are not counted)."""
    return (
        posts.filter(F.col(ts_col).isNotNull())
        .groupBy(utc_date(ts_col).alias("date"))
        .agg(F.approx_count_distinct("username", rsd).alias("approx_users"))
        .orderBy("date")
    )


def approx_length_quantiles(
    posts: DataFrame,
    quantiles: tuple[float, float] = (0.5, 0.9),
    accuracy: int = 10_000,
    ts_col: str = "event_time",
    length_col: str | None = None,
) -> DataFrame:
    """Exact post count and approximate length quantiles per UTC day.

    With ``accuracy`` A the rank error is at most n / A, and the returned
    value is always the length of an actual post. ``length_col`` names
    precomputed lengths; otherwise ``content`` is measured.
    """
    length = F.col(length_col) if length_col else code_points("content")
    q = F.percentile_approx(length, list(quantiles), accuracy)
    return (
        posts.filter(F.col(ts_col).isNotNull() & length.isNotNull())
        .groupBy(utc_date(ts_col).alias("date"))
        .agg(F.count(F.lit(1)).alias("n_posts"), q.alias("_q"))
        .select(
            "date",
            "n_posts",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
        .orderBy("date")
    )


def top_posters(posts: DataFrame, k: int = 10, ts_col: str = "event_time") -> DataFrame:
    """The k users with the most posts (NULL username counted as 'unknown').

    Counts are exact: a partial aggregate per task followed by a top-k, so a
    bot writing a third of all posts adds one row per task to the shuffle.
    Exact counts meet any over-estimate bound a sketch would promise.
    """
    return (
        posts.filter(F.col(ts_col).isNotNull())
        .groupBy(F.coalesce(F.col("username"), F.lit("unknown")).alias("username"))
        .agg(F.count(F.lit(1)).alias("approx_posts"))
        .orderBy(F.desc("approx_posts"), "username")
        .limit(k)
    )
