"""The streaming jobs: windowed aggregates to two tables, topic inspection, post scoring.

Every query gets its own checkpoint folder under ``checkpoint_root``, so each
resumes from its own offsets and state after a stop; sinks are either
Parquet folders (Spark's exactly-once file sink) or ``foreachBatch``
writers such as :func:`pulsepost.streaming.queries.jdbc_append_writer`,
whose errors fail the query.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsepost.functions.text import sentiment_name
from pulsepost.operators.ingest import decode_posts, filter_language, with_event_time
from pulsepost.operators.sentiment import score
from pulsepost.schemas import WIDE
from pulsepost.streaming.aggregates import stream_posts, stream_window_avg_length, stream_window_counts
from pulsepost.streaming.late import late_rows_writer
from pulsepost.streaming.queries import await_all, start, start_aggregate


POST_COLUMNS = ("lang", "username", "content", "timestamp")


@dataclass(frozen=True)
class Sink:
    """Where a query appends: a Parquet folder, or a foreachBatch writer."""

    path: str | None = None
    writer: Callable[[DataFrame, int], None] | None = None

    def options(self) -> dict:
        return {"path": self.path, "batch_writer": self.writer}


def land_posts(
    records: DataFrame,
    sink: Sink,
    checkpoint: str,
    available_now: bool = False,
    conf: dict[str, str] | None = None,
) -> StreamingQuery:
    """Decode the topic's English posts and append them as :data:`pulsepost.schemas.LANDED_POST`, as delivered.

    Queries that read the landed posts don't each have to decode the topic; see
    ``decoded`` of :func:`start_aggregates`.
    """
    posts = stream_posts(records, ("en",), POST_COLUMNS)
    return start(posts, checkpoint, name="land_posts", available_now=available_now, conf=conf, **sink.options())


def start_aggregates(
    records: DataFrame,
    counts: Sink,
    lengths: Sink | None,
    checkpoint_root: str,
    late_path: str | None = None,
    size: str = "1 minute",
    delay: str = "1 minute",
    available_now: bool = False,
    partitions: int | None = None,
    processing_time: str | None = None,
    dedupe: bool = True,
    conf: dict[str, str] | None = None,
    decoded: bool = False,
) -> list[StreamingQuery]:
    """Start the count and mean-length queries (and optionally the late-row side table).

    Each query reads the topic itself and keeps its own offsets and state,
    so a failure in one never corrupts the other. ``partitions`` is the
    number of state stores (and shuffle width) of each query. Keep
    ``dedupe`` for landed record files, which can hold copies; a Kafka
    subscription delivers each offset once, so ``dedupe=False`` suits it.
    ``conf`` holds extra settings for each query (captured at its start).
    With ``decoded``, ``records`` are the posts that :func:`land_posts` wrote.
    """
    posts = records if decoded else stream_posts(records, ("en",), POST_COLUMNS)
    queries = [
        start_aggregate(
            stream_window_counts(
                posts.select("topic", "partition", "offset", "event_time", "lang"), size, delay, dedupe=dedupe
            ),
            f"{checkpoint_root}/toot_counts_window",
            name="toot_counts_window",
            available_now=available_now,
            processing_time=processing_time,
            partitions=partitions,
            conf=conf,
            **counts.options(),
        ),
    ]
    if lengths is not None:
        queries.append(
            start_aggregate(
                stream_window_avg_length(
                    posts.select("topic", "partition", "offset", "event_time", "username", "content"),
                    size,
                    delay,
                    dedupe=dedupe,
                ),
                f"{checkpoint_root}/avg_toot_length",
                name="avg_toot_length",
                available_now=available_now,
                processing_time=processing_time,
                partitions=partitions,
                conf=conf,
                **lengths.options(),
            )
        )
    if late_path is not None:
        queries.append(
            start(
                posts.select("topic", "partition", "offset", "event_time", "timestamp"),
                f"{checkpoint_root}/late_posts",
                batch_writer=late_rows_writer(late_path, f"{checkpoint_root}/late_watermarks", size, delay),
                name="late_posts",
                available_now=available_now,
                processing_time=processing_time,
                partitions=partitions,
                conf=conf,
            )
        )
    return queries


def run_aggregates(
    spark: SparkSession, records: DataFrame, counts: Sink, lengths: Sink | None, checkpoint_root: str, **kw
) -> None:
    """Run :func:`start_aggregates` until the queries end; the job ends when either query ends."""
    drain = bool(kw.get("available_now"))
    await_all(spark, start_aggregates(records, counts, lengths, checkpoint_root, **kw), drain=drain)


def inspect_topic(
    records: DataFrame,
    sink: Sink,
    checkpoint: str,
    available_now: bool = False,
    partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> StreamingQuery:
    """Decode every record under the inspection schema and append it as delivered; no filter or window.

    A record that was delivered twice is stored twice, so no record is ever held back or dropped
    here. Readers keep one of each with :func:`pulsepost.sources.topic.distinct_records`.
    """
    rows = decode_posts(records, schema=WIDE).drop("topic")
    return start(
        rows,
        checkpoint,
        name="inspect_topic",
        available_now=available_now,
        partitions=partitions,
        conf=conf,
        **sink.options(),
    )


def scan_topic(
    records: DataFrame,
    sink: Sink,
    checkpoint: str,
    available_now: bool = False,
    partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append the topic records as delivered; copies go on reading, as with :func:`inspect_topic`."""
    return start(
        records,
        checkpoint,
        name="topic_scan",
        available_now=available_now,
        partitions=partitions,
        conf=conf,
        **sink.options(),
    )


def score_post_stream(records: DataFrame, model: PipelineModel) -> DataFrame:
    """English posts with content, as delivered, scored with ``model``; no watermark on event time."""
    posts = filter_language(decode_posts(records))
    posts = posts.filter(F.col("content").isNotNull())
    posts = with_event_time(posts.select("partition", "offset", "username", "content", "created_at"))
    scored = score(model, posts, "content", clean=True)
    return scored.select(
        "partition",
        "offset",
        "username",
        "event_time",
        F.col("prediction").alias("sentiment_label"),
        sentiment_name("prediction").alias("sentiment"),
    )
