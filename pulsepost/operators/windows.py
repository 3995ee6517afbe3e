"""Tumbling event-time windows over decoded posts, in batch.

Windows are half-open ``[start, end)`` and aligned to the epoch, so one-minute
and one-day windows fall on UTC minute and midnight boundaries whatever the
session time zone. Only non-empty windows get a row; nothing fills gaps.
A NULL key is renamed 'unknown' *before* grouping, so it merges with a real
key 'unknown' and (window_start, key) stays unique.

These functions expect one row per topic record; see
:func:`pulsepost.sources.topic.distinct_records`. The streaming versions live
in :mod:`pulsepost.streaming.aggregates`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsepost.functions.text import code_points


def named_key(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit("unknown")).alias(col)


def _shape(df: DataFrame, key: str, measures: list[str]) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        key,
        *measures,
    )


def window_counts(posts: DataFrame, size: str = "1 minute", key: str = "lang", ts_col: str = "event_time") -> DataFrame:
    """Posts per (window, key): window_start, window_end, key, count."""
    agg = (
        posts.filter(F.col(ts_col).isNotNull())
        .groupBy(F.window(ts_col, size).alias("window"), named_key(key))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _shape(agg, key, ["count"])


def window_post_lengths(
    posts: DataFrame,
    size: str = "1 minute",
    key: str = "username",
    ts_col: str = "event_time",
    content_col: str = "content",
    length_col: str | None = None,
) -> DataFrame:
    """Mean content length per (window, key), with the post counts behind it.

    avg_len is the mean length in code points over non-NULL content (NULL when
    all of it is NULL); n_posts counts the group's posts and n_len those with
    content, so avg_len * n_len is the group's total length. Pass
    ``length_col`` when the lengths were computed earlier (for instance
    before a shuffle, so the text itself need not travel).
    """
    length = F.col(length_col) if length_col else code_points(content_col)
    agg = (
        posts.filter(F.col(ts_col).isNotNull())
        .groupBy(F.window(ts_col, size).alias("window"), named_key(key))
        .agg(
            F.avg(length).alias("avg_len"),
            F.count(F.lit(1)).alias("n_posts"),
            F.count(length).alias("n_len"),
        )
    )
    return _shape(agg, key, ["avg_len", "n_posts", "n_len"])


def window_avg_length(posts: DataFrame, size: str = "1 minute", key: str = "username", ts_col: str = "event_time") -> DataFrame:
    """Mean content length per (window, key): window_start, window_end, key, avg_len."""
    return window_post_lengths(posts, size, key, ts_col).drop("n_posts", "n_len")
