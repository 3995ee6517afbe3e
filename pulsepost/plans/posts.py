"""Queries over the post topic: decoding, windows, reports and sketches.

The topic table is read once per query with only the columns the query needs;
the record dedupe runs after decoding and projection, so the shuffle carries
a few short columns rather than whole payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsepost.functions.text import code_points
from pulsepost.operators import approx, hashtags, mentions, reports, retention, windows
from pulsepost.operators.ingest import (
    decode_posts,
    filter_language,
    naming_language,
    quarantine_records,
    with_event_date,
    with_event_time,
)
from pulsepost.schemas import MESSAGE, WIDE
from pulsepost.session import shared_root
from pulsepost.sources.tables import read_table
from pulsepost.sources.topic import distinct_records

TOPIC_TABLE = "toot_messages"


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_TABLE).select("topic", "partition", "offset", "value")


def _drop_topic(df: DataFrame) -> DataFrame:
    return df.drop("topic")


def decoded_posts(spark: SparkSession, folder: str) -> DataFrame:
    """decode_posts: one row per distinct record with the four post fields."""
    return _drop_topic(distinct_records(decode_posts(topic_records(spark, folder))))


def decoded_wide(spark: SparkSession, folder: str) -> DataFrame:
    """decode_wide: one row per distinct record under the inspection schema."""
    return _drop_topic(distinct_records(decode_posts(topic_records(spark, folder), schema=WIDE)))


def event_times(spark: SparkSession, folder: str) -> DataFrame:
    """parse_event_time: created_at text and its parsed UTC instant per record."""
    posts = decode_posts(topic_records(spark, folder)).select("topic", "partition", "offset", "created_at")
    return _drop_topic(with_event_time(distinct_records(posts)))


def language_posts(spark: SparkSession, folder: str, langs: Sequence[str] | None = ("en",)) -> DataFrame:
    """filter_language: decoded posts in ``langs`` (English by default; None keeps all)."""
    return _drop_topic(distinct_records(filter_language(decode_posts(topic_records(spark, folder)), langs)))


def timed_posts(
    spark: SparkSession, folder: str, langs: Sequence[str] | None = ("en",), columns: Sequence = ()
) -> DataFrame:
    """Distinct posts in ``langs`` with a parsed event time, projected to ``columns``.

    The language filter runs before the dedupe (copies carry the same
    payload, so they share a language) and rows without an event time are
    dropped, so the shuffle only carries posts that take part. ``columns``
    may hold expressions such as a content length, computed before the
    shuffle so that long texts never travel.
    """
    posts = filter_language(decode_posts(naming_language(topic_records(spark, folder), langs)), langs)
    posts = with_event_time(posts).filter(F.col("event_time").isNotNull())
    posts = posts.select("topic", "partition", "offset", "event_time", *columns)
    return distinct_records(posts)


def bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """bad_message_quarantine: records whose payload is not one JSON object."""
    return _drop_topic(distinct_records(quarantine_records(topic_records(spark, folder))))


def landed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct decoded post with its event time and UTC event date."""
    posts = decode_posts(topic_records(spark, folder))
    return _drop_topic(with_event_date(with_event_time(distinct_records(posts))))


def landed_posts_table(
    spark: SparkSession,
    path: str,
    langs: Sequence[str] | None = ("en",),
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Posts from a folder written by the land job, with an event time, in ``langs``.

    The land job already removed record copies and parsed the time, so the
    window and report operators can run on this directly. Date bounds
    (inclusive, 'yyyy-MM-dd') prune whole ``event_date`` partitions at the
    scan, and only the columns a report uses are read.
    """
    posts = spark.read.parquet(path)
    if first_date:
        posts = posts.filter(F.col("event_date") >= F.lit(first_date).cast("date"))
    if last_date:
        posts = posts.filter(F.col("event_date") <= F.lit(last_date).cast("date"))
    return filter_language(posts.filter(F.col("event_time").isNotNull()), langs)


# Window series ---------------------------------------------------------------


def english_window_counts(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    """English posts per one-minute (or ``size``) event-time window."""
    return windows.window_counts(timed_posts(spark, folder, ("en",), ["lang"]), size)


def all_language_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per one-minute window and language, every language kept."""
    return windows.window_counts(timed_posts(spark, folder, None, ["lang"]))


def _with_length(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return timed_posts(spark, folder, ("en",), [*columns, code_points("content").alias("content_len")])


def english_post_lengths(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    """Mean English content length per window and user, with the post counts behind it."""
    return windows.window_post_lengths(_with_length(spark, folder, "username"), size, length_col="content_len")


def english_window_avg_length(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    """Mean English content length per window and user."""
    return english_post_lengths(spark, folder, size).drop("n_posts", "n_len")


def english_series(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """:func:`english_window_counts` and :func:`english_window_avg_length` from one pass over the topic.

    Each user's posts in a window are counted once and kept in the shared folder; both series come from these rows.
    """
    shared_root(spark)
    by_user = english_post_lengths(spark, folder).checkpoint()
    counts = by_user.groupBy("window_start", "window_end", F.lit("en").alias("lang")).agg(F.sum("n_posts").alias("count"))
    return counts, by_user.drop("n_posts", "n_len")


def english_daily_avg_length(spark: SparkSession, folder: str) -> DataFrame:
    """Mean English content length per user over one-day windows."""
    return english_window_avg_length(spark, folder, "1 day")


# Reports ---------------------------------------------------------------------


def daily_english_activity(spark: SparkSession, folder: str) -> DataFrame:
    """How active was each day in English: active minutes and posts per date."""
    return reports.daily_post_counts(english_window_counts(spark, folder)).orderBy("date")


def daily_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Active minutes per day and language of the English count series."""
    return reports.daily_by_language(english_window_counts(spark, folder))


def daily_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Active minutes and posts per day and language, all languages."""
    return reports.daily_post_counts(all_language_window_counts(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Window rows per day of the English count series."""
    return reports.daily_totals(english_window_counts(spark, folder))


def days_covered(spark: SparkSession, folder: str) -> DataFrame:
    """Number of days with English posts."""
    return reports.days_covered(english_window_counts(spark, folder))


def length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of per-window mean lengths and the number of (window, user) rows."""
    return reports.length_stats(english_window_avg_length(spark, folder))


def weighted_length_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean length over English posts with an event time, each post weighing the same."""
    posts = _with_length(spark, folder).filter(F.col("content_len").isNotNull())
    return posts.agg(
        F.avg("content_len").alias("weighted_mean"),
        F.count(F.lit(1)).alias("n_len"),
    )


def top_lengths(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k (window, user) rows with the longest mean English post."""
    return reports.top_lengths(english_window_avg_length(spark, folder), k)


def active_users(spark: SparkSession, folder: str, more_than: int = 3) -> DataFrame:
    """Users active in more than ``more_than`` one-minute windows, busiest first."""
    return reports.active_users(english_window_avg_length(spark, folder), more_than)


def active_users_posts(spark: SparkSession, folder: str, more_than: int = 3) -> DataFrame:
    """Active users with their active minutes and English posts."""
    return reports.active_users_posts(english_post_lengths(spark, folder), more_than)


def hashtag_trends(spark: SparkSession, folder: str) -> DataFrame:
    """How much each hashtag was used each day, its rank that day and the change from the day before."""
    tagged = StructType([MESSAGE[c] for c in ("username", "created_at", "hashtags")])
    posts = with_event_time(decode_posts(topic_records(spark, folder), schema=tagged)).drop("created_at")
    return hashtags.hashtag_trends(distinct_records(posts.where("event_time IS NOT NULL AND size(hashtags) > 0")))


def related_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Which hashtags go together, and how far that exceeds chance."""
    posts = decode_posts(topic_records(spark, folder), schema=StructType([MESSAGE["hashtags"]])).where("size(hashtags) > 0")
    shared_root(spark)
    return hashtags.related_hashtags(hashtags.hashtag_pairs(distinct_records(posts)).checkpoint())


def account_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the accounts that first posted on a day, how many posted again each day after."""
    posts = decode_posts(topic_records(spark, folder), schema=StructType([MESSAGE[c] for c in ("username", "created_at")]))
    # An account's days are distinct, so copies of a record change nothing.
    return retention.account_retention(with_event_time(posts.where("username IS NOT NULL")))


def post_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and distinct users by day, by language and overall."""
    posts = decode_posts(topic_records(spark, folder), drop_bad=True).drop("content")
    return reports.post_totals(distinct_records(with_event_time(posts).drop("created_at")))


def mention_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every account by who mentions it, over all posts that state their author."""
    posts = decode_posts(topic_records(spark, folder), schema=StructType([MESSAGE[c] for c in ("username", "content")])).where("username IS NOT NULL")
    # Links are distinct, so copies of a record change nothing.
    shared_root(spark)
    links = mentions.mention_links(posts).checkpoint()
    accounts = posts.select("username").union(links.select("target")).distinct()
    return mentions.mention_rank(accounts, links)


# Sketches --------------------------------------------------------------------


def approx_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct English posters per day."""
    return approx.approx_daily_users(timed_posts(spark, folder, ("en",), ["username"]))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and approximate median and 90th-percentile length per day, English posts."""
    return approx.approx_length_quantiles(_with_length(spark, folder), length_col="content_len")


def approx_top_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most active English posters."""
    return approx.top_posters(timed_posts(spark, folder, ("en",), ["username"]))
