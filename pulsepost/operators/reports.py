"""Reports over the stored count and length series.

``counts`` has (window_start, window_end, lang, count) and ``lengths`` has
(window_start, window_end, username, avg_len). The reports count *rows* of
these series as the daily job always has: ``total_toots`` is active minutes,
not posts, and ``toot_count`` is a user's active minutes. Where a caller needs
posts, the ``post_count`` columns sum the stored counts instead.

All aggregations here are partial/final hash aggregates, so a hot user or
language reduces to one row per map task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsepost.functions.time import utc_date
from pulsepost.operators.windows import window_counts


def dedupe_series(series: DataFrame, key: str) -> DataFrame:
    """One row per (window_start, key): replayed micro-batches append identical rows."""
    return series.dropDuplicates(["window_start", key])


def missing_counts(stored: DataFrame, true: DataFrame) -> DataFrame:
    """Where a stored count series falls short of the true one.

    Returns window_start, window_end, lang, stored_count (0 without a stored row),
    true_count and missing, for windows whose counts differ. Rows that the stored
    series holds twice are read once.
    """
    before = dedupe_series(stored, "lang").select(F.col("window_start").alias("_start"), F.col("lang").alias("_lang"), F.col("count").alias("_count"))
    both = true.join(before, (F.col("window_start") == F.col("_start")) & (F.col("lang") == F.col("_lang")), "left")
    counted = both.select("window_start", "window_end", "lang", F.coalesce("_count", F.lit(0).cast("long")).alias("stored_count"), F.col("count").alias("true_count"))
    return counted.withColumn("missing", F.col("true_count") - F.col("stored_count")).where("missing != 0")


def with_report_date(series: DataFrame) -> DataFrame:
    return series.withColumn("date", utc_date("window_start"))


def daily_by_language(counts: DataFrame) -> DataFrame:
    """Window rows per (date, lang), ordered by date then total_toots descending."""
    return (
        with_report_date(counts)
        .groupBy("date", "lang")
        .agg(F.count(F.lit(1)).alias("total_toots"))
        .orderBy("date", F.desc("total_toots"))
    )


def daily_post_counts(counts: DataFrame) -> DataFrame:
    """Window rows and posts per (date, lang), ordered by date and lang."""
    return (
        with_report_date(counts)
        .groupBy("date", "lang")
        .agg(F.count(F.lit(1)).alias("total_toots"), F.sum("count").cast("bigint").alias("post_count"))
        .orderBy("date", "lang")
    )


def daily_totals(counts: DataFrame) -> DataFrame:
    """(window, lang) rows per date, ordered by date."""
    return with_report_date(counts).groupBy("date").agg(F.count(F.lit(1)).alias("total_windows")).orderBy("date")


def days_covered(counts: DataFrame) -> DataFrame:
    """Number of distinct report dates."""
    return with_report_date(counts).select("date").distinct().agg(F.count(F.lit(1)).alias("n_days"))


def length_stats(lengths: DataFrame) -> DataFrame:
    """Unweighted mean of avg_len (NULLs skipped) and the row count (NULLs included)."""
    return lengths.agg(
        F.avg("avg_len").alias("moyenne_globale"),
        F.count(F.lit(1)).alias("nombre_total_mesures"),
    )


def weighted_length_mean(post_lengths: DataFrame) -> DataFrame:
    """Mean length over posts rather than over windows, from a series with n_len."""
    return post_lengths.agg(
        (F.sum(F.col("avg_len") * F.col("n_len")) / F.sum("n_len")).alias("weighted_mean"),
        F.coalesce(F.sum("n_len"), F.lit(0)).cast("bigint").alias("n_len"),
    )


def top_lengths(lengths: DataFrame, k: int = 10) -> DataFrame:
    """The k (window, user) rows with the highest avg_len, NULLs last.

    Ties are broken by window_start, then username in binary order, so the
    result is repeatable. Sort and limit together plan as a top-k
    (TakeOrderedAndProject): each task keeps k rows, never the whole table.
    """
    return lengths.orderBy(F.desc_nulls_last("avg_len"), F.asc("window_start"), F.asc("username")).limit(k)


def active_users(lengths: DataFrame, more_than: int = 3) -> DataFrame:
    """Users with more than ``more_than`` (window, user) rows, busiest first."""
    return (
        lengths.groupBy("username")
        .agg(F.count(F.lit(1)).alias("toot_count"))
        .filter(F.col("toot_count") > more_than)
        .orderBy(F.desc("toot_count"), "username")
    )


def active_users_posts(post_lengths: DataFrame, more_than: int = 3) -> DataFrame:
    """Active users with their active minutes and their number of posts."""
    return (
        post_lengths.groupBy("username")
        .agg(F.count(F.lit(1)).alias("toot_count"), F.sum("n_posts").cast("bigint").alias("post_count"))
        .filter(F.col("toot_count") > more_than)
        .orderBy(F.desc("toot_count"), "username")
    )


def post_totals(posts: DataFrame) -> DataFrame:
    """Posts and distinct users by day, by language and overall: level, date, lang, n_posts, n_users.

    ``level`` ('day', 'language' or 'all') says what a row totals, so the NULL date of
    posts without a time can't be taken for a total. ``posts`` has event_time, lang and
    username. They are added up by day, language and user once; the three levels come
    from those sums in one pass. Without any posts, only the 'all' row remains.
    """
    unknown = lambda c: F.coalesce(F.col(c), F.lit("unknown")).alias(c)
    by_user = posts.groupBy(utc_date("event_time").alias("date"), unknown("lang"), unknown("username")).agg(F.count(F.lit(1)).alias("n"))
    # Grouping sets give no total for an empty table, so a row without posts or user takes part.
    nobody = posts.sparkSession.range(1).select(*(F.lit(None).cast(t).alias(c) for c, t in by_user.dtypes[:3]), F.lit(0).cast("long").alias("n"))
    sums = by_user.unionByName(nobody).groupingSets([["date"], ["lang"], []], "date", "lang")
    totals = sums.agg(F.grouping_id().alias("left_out"), F.sum("n").alias("n_posts"), F.countDistinct("username").alias("n_users"))
    level = F.when(F.col("left_out") == 1, "day").when(F.col("left_out") == 2, "language").otherwise("all")
    return totals.select(level.alias("level"), "date", "lang", "n_posts", "n_users").where("n_posts > 0 OR level = 'all'")


def range_reports(posts: DataFrame) -> DataFrame:
    """Daily activity by language and active users over ``posts`` in one table: report, date, name, total.

    ``posts`` are those of the dates wanted, with event_time, lang and username.
    """
    daily = daily_by_language(window_counts(posts)).select(F.lit("daily_by_language").alias("report"), "date", F.col("lang").alias("name"), F.col("total_toots").alias("total"))
    users = active_users(window_counts(posts, key="username"))
    return daily.unionByName(users.select(F.lit("active_users").alias("report"), F.lit(None).cast("date").alias("date"), F.col("username").alias("name"), F.col("toot_count").alias("total")))


def stage_counts(tables: list[tuple[DataFrame, dict[str, Column]]]) -> DataFrame:
    """Row counts of named stages as (stage, n_rows).

    Each table comes with the condition that its rows meet in each stage, so all
    stages of a table are counted in one pass over it.
    """
    counted = [df.agg(*(F.count_if(c).alias(name) for name, c in stages.items())).unpivot([], list(stages), "stage", "n_rows") for df, stages in tables]
    return reduce(DataFrame.unionByName, counted)
