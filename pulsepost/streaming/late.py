"""Side table of the posts the watermarked aggregates drop as late.

Spark's aggregates discard late rows silently, so a companion query over the
same post stream replays the watermark rule in ``foreachBatch``: a post is late when its
window ended at or before the watermark left by the previous batch, and the
watermark after a batch is the newest event time so far minus ``delay``.

The side table lists exactly the rows the aggregates dropped when both
queries see the same micro-batches, as with a file source read a fixed
number of files per trigger. Over Kafka each query sizes its own batches,
so the list can differ near batch boundaries.

The running watermark is kept per epoch in a small file beside the query's
checkpoint, and the late rows of each epoch are written to their own
``batch=<id>`` folder with overwrite, so a replayed epoch after a failure
rewrites the same rows instead of adding them again. A record delivered twice is
written twice; :func:`read_late_rows` returns it once, so that writing needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def late_rows_writer(late_path: str, state_path: str, size: str = "1 minute", delay: str = "1 minute"):
    """A foreachBatch function recording late posts of each micro-batch.

    Input rows need topic, partition, offset, event_time and the broker
    ``timestamp``. Output rows: partition, offset, event_time, timestamp,
    batch_hour (start of the hour of the broker time) and the watermark in
    force for the batch. The running watermark is a one-line file per epoch
    (epoch micros), written through the Hadoop FileSystem API like Spark's
    own offset log, so tracking it costs no Spark job.
    """
    memo: dict[str, int | None] = {}

    def fs_and_path(spark, path: str):
        jvm = spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm

    def previous_watermark(spark, epoch_id: int) -> int | None:
        if memo.get("epoch") == epoch_id - 1:
            return memo.get("watermark")
        fs, root, jvm = fs_and_path(spark, state_path)
        if not fs.exists(root):
            return None
        epochs = [int(st.getPath().getName()) for st in fs.listStatus(root) if st.getPath().getName().isdigit()]
        earlier = [e for e in epochs if e < epoch_id]
        if not earlier:
            return None
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{state_path}/{max(earlier)}"))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream))
        text = reader.readLine()
        reader.close()
        return None if text in (None, "", "none") else int(text)

    def save_watermark(spark, epoch_id: int, wm: int | None) -> None:
        fs, _, jvm = fs_and_path(spark, state_path)
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{state_path}/{epoch_id}"), True)
        out.write(bytearray(("none" if wm is None else str(wm)).encode()))
        out.close()

    def delay_micros(spark) -> int:
        if "delay" not in memo:
            zero = F.timestamp_micros(F.lit(0))
            memo["delay"] = spark.range(1).select(F.unix_micros(zero + F.expr(f"INTERVAL '{delay}'"))).first()[0]
        return memo["delay"]

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Two passes over the posts, which are decoded once.
        batch = batch.persist()
        try:
            record(batch, epoch_id)
        finally:
            batch.unpersist()

    def record(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        wm = previous_watermark(spark, epoch_id)
        window_end = F.unix_micros(F.window("event_time", size).end)
        # Copies do not change a max or a min, so the stats need no dedupe.
        stats = batch.agg(
            F.max(F.unix_micros("event_time")).alias("newest"),
            F.min(window_end).alias("first_end"),
        ).first()
        if wm is not None and stats.first_end is not None and stats.first_end <= wm:
            late = batch.filter(window_end <= F.lit(wm)).select(
                "partition",
                "offset",
                "event_time",
                "timestamp",
                F.date_trunc("hour", "timestamp").alias("batch_hour"),
                F.timestamp_micros(F.lit(wm)).alias("watermark"),
            )
            late.write.mode("overwrite").parquet(f"{late_path}/batch={epoch_id}")
        new_wm = wm
        if stats.newest is not None:
            candidate = stats.newest - delay_micros(spark)
            if new_wm is None or candidate > new_wm:
                new_wm = candidate
        save_watermark(spark, epoch_id, new_wm)
        memo["epoch"], memo["watermark"] = epoch_id, new_wm

    return write


LATE_SCHEMA = "partition INT, offset BIGINT, event_time TIMESTAMP, timestamp TIMESTAMP, batch_hour TIMESTAMP, watermark TIMESTAMP"


def read_late_rows(spark, late_path: str) -> DataFrame:
    """The distinct late rows recorded under ``late_path``; empty when no batch had any."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(late_path)
    if not p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], LATE_SCHEMA)
    return spark.read.schema(LATE_SCHEMA).option("recursiveFileLookup", "true").parquet(late_path).distinct()
