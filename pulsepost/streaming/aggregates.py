"""Watermarked one-minute aggregates over the post stream.

Semantics (the same for both aggregates, which see the same posts):

* English posts with an event time take part; nothing else counts or moves
  the watermark, because the language filter runs before the watermark.
* After each micro-batch the watermark is the newest event time seen minus
  ``delay``. A post whose window ended at or before the watermark left by the
  previous batch is dropped as late; a window is emitted once, in append
  mode, when its end is at or before the watermark. Open windows at the end
  of a finite input are never emitted.
* Each topic record counts once, even when delivered twice.

Spark 4 judges late rows against the watermark of the batch *before* the
previous one when a query may hold several stateful operators. Each query
here holds exactly one (the aggregate), and is started with
``spark.sql.streaming.statefulOperator.allowMultiple=false`` so lateness is
judged against the previous batch's watermark, as stated above. For the same
reason, duplicate deliveries are removed inside the aggregate: each record is a
group of its own, with a small state row, and :func:`closed_totals` adds up the
records of the windows that a micro-batch closes. All records of a window leave
the state together, so the totals of a batch are final.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.functions.text import code_points
from pulsepost.operators.ingest import decode_posts, filter_language, naming_language, with_event_time
from pulsepost.operators.windows import named_key

SINGLE_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def stream_posts(records: DataFrame, langs: Sequence[str] | None = ("en",), columns: Sequence[str] = ()) -> DataFrame:
    """Decoded posts in ``langs`` with an event time, keeping the record key."""
    named = naming_language(records, langs)
    posts = filter_language(decode_posts(named, carry=[c for c in columns if c in records.columns]), langs)
    posts = with_event_time(posts).filter(F.col("event_time").isNotNull())
    return posts.select("topic", "partition", "offset", "event_time", *columns)


RECORD = ("topic", "partition", "offset")


def _shape(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *columns)


def _grouped(posts: DataFrame, size: str, delay: str, key: str, dedupe: bool):
    record = RECORD if dedupe else ()
    return posts.withWatermark("event_time", delay).groupBy(F.window("event_time", size).alias("window"), named_key(key), *record)


def stream_window_counts(
    posts: DataFrame, size: str = "1 minute", delay: str = "1 minute", key: str = "lang", dedupe: bool = True
) -> DataFrame:
    """Closed-window post counts per (window, key); emitted once per window.

    With ``dedupe`` the rows are the distinct records of the closed windows, which
    :func:`closed_totals` counts; :func:`pulsepost.streaming.queries.start_aggregate`
    does so for each micro-batch. A Kafka subscription hands each offset to a query
    once, so pass ``dedupe=False`` there and the state is a single count per window.
    """
    agg = _grouped(posts, size, delay, key, dedupe).agg(F.count(F.lit(1)).alias("count"))
    return _shape(agg, key, *RECORD) if dedupe else _shape(agg, key, "count")


def stream_window_post_lengths(
    posts: DataFrame, size: str = "1 minute", delay: str = "1 minute", key: str = "username", dedupe: bool = True
) -> DataFrame:
    """Closed-window mean content length per (window, key), with n_posts and n_len.

    ``dedupe`` as in :func:`stream_window_counts`.
    """
    length = code_points("content")
    grouped = _grouped(posts, size, delay, key, dedupe)
    if dedupe:
        return _shape(grouped.agg(F.max(length).alias("len")), key, *RECORD, "len")
    agg = grouped.agg(F.avg(length).alias("avg_len"), F.count(F.lit(1)).alias("n_posts"), F.count(length).alias("n_len"))
    return _shape(agg, key, "avg_len", "n_posts", "n_len")


def closed_totals(records: DataFrame) -> DataFrame:
    """Add up the records of closed windows to the columns of the stored series."""
    key = next(c for c in records.columns if c not in ("window_start", "window_end", "len", *RECORD))
    total = F.avg("len").alias("avg_len") if "len" in records.columns else F.count(F.lit(1)).alias("count")
    return records.groupBy("window_start", "window_end", key).agg(total)


def stream_window_avg_length(
    posts: DataFrame, size: str = "1 minute", delay: str = "1 minute", dedupe: bool = True
) -> DataFrame:
    """Closed-window mean content length per user, as :func:`stream_window_post_lengths` without its counts."""
    return stream_window_post_lengths(posts, size, delay, dedupe=dedupe).drop("n_posts", "n_len")
