"""Starting, draining and fanning out streaming queries, and the table sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsepost.streaming.aggregates import SINGLE_WATERMARK, closed_totals


def start(
    df: DataFrame,
    checkpoint: str,
    path: str | None = None,
    batch_writer: Callable[[DataFrame, int], None] | None = None,
    name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    conf: dict[str, str] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start an append-mode query with its own checkpoint.

    Output goes to a Parquet folder through Spark's file sink (exactly once,
    via its metadata log) when ``path`` is given, to the driver's console
    when ``path == "console"`` (for watching a topic), or to ``batch_writer`` via
    ``foreachBatch`` (errors propagate and fail the query, so a failed batch
    is not marked done and is replayed on restart). ``conf`` settings apply
    to this query only: the query captures the session settings when it
    starts and the session is restored afterwards. ``partitions`` sets the
    query's shuffle width, which for a stateful query is also its number of
    state stores; the first start records it in the checkpoint for good.
    """
    spark = df.sparkSession
    w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    if batch_writer is not None:
        w = w.foreachBatch(batch_writer)
    elif path == "console":
        w = w.format("console").option("truncate", "false")
    elif path is not None:
        w = w.format("parquet").option("path", path)
    else:
        raise ValueError("give a path, 'console' or a batch_writer")
    conf = dict(conf or {})
    if partitions:
        conf["spark.sql.shuffle.partitions"] = str(partitions)
    saved = {}
    for k, v in conf.items():
        saved[k] = spark.conf.get(k, None)
        spark.conf.set(k, v)
    try:
        return w.start()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_aggregate(df: DataFrame, checkpoint: str, **kw) -> StreamingQuery:
    """Start a windowed aggregate with previous-batch lateness (see :mod:`aggregates`).

    An aggregate that keeps single records is totalled in each micro-batch before
    it is written. A Parquet sink then gets one folder for each batch, which a
    replay of the batch overwrites.
    """
    if "offset" in df.columns:
        path, writer = kw.pop("path", None), kw.pop("batch_writer", None)

        def write_totals(batch: DataFrame, epoch_id: int) -> None:
            totals = closed_totals(batch)
            if writer is not None:
                writer(totals, epoch_id)
            elif path == "console":
                totals.show(truncate=False)
            else:
                totals.write.mode("overwrite").parquet(f"{path}/batch={epoch_id}")

        kw["batch_writer"] = write_totals
    conf = dict(SINGLE_WATERMARK)
    conf.update(kw.pop("conf", None) or {})
    return start(df, checkpoint, conf=conf, **kw)


def await_all(spark: SparkSession, queries: list[StreamingQuery], drain: bool = False) -> None:
    """Wait on a fan-out of queries; the job ends when either query ends.

    As soon as one query fails, or (for a continuous job) ends at all, the
    others are stopped and a failure is raised. With ``drain=True``
    (``availableNow`` triggers) queries that finish their input normally
    let the others finish too.
    """
    pending = list(queries)
    while pending:
        try:
            spark.streams.awaitAnyTermination()
        except StreamingQueryException:
            pass  # the failed query is found below and its siblings stopped
        spark.streams.resetTerminated()
        for q in list(pending):
            if q.isActive:
                continue
            pending.remove(q)
            error = q.exception()
            if error is not None or not drain:
                for other in pending:
                    other.stop()
                pending.clear()
                if error is not None:
                    raise RuntimeError(f"streaming query {q.name or q.id} failed: {error}")


def jdbc_append_writer(url: str, table: str, properties: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer appending each micro-batch to a JDBC table; errors fail the query.

    Appends commit per partition, so a replayed batch can write its rows
    again; readers remove repeats with
    :func:`pulsepost.operators.reports.dedupe_series`.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.jdbc(url=url, table=table, mode="append", properties=properties)

    return write
