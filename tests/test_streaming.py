"""Streaming aggregates on a hand-made watermark trace, one file per micro-batch."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from pulsepost.schemas import LANDED_POST, TOPIC_RECORD
from pulsepost.plans.jobs import publish_statuses
from pulsepost.sources.topic import distinct_records, read_topic_files
from pulsepost.streaming.jobs import Sink, inspect_topic, land_posts, run_aggregates, scan_topic
from pulsepost.streaming.late import read_late_rows
from pulsepost.streaming.queries import await_all

# Made-up English posts on 2024-01-01; each inner list is one micro-batch.
TRACE = [["00:00:10", "00:00:50", "00:01:00"], ["00:02:00"], ["00:00:20", "00:01:30"], ["00:00:30", "00:05:00"]]


def write_batches(spark, folder, batches, first_offset=0):
    os.makedirs(folder, exist_ok=True)
    offset = first_offset
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            lang = "en" if t is not None and not t.startswith("09") else "fr"
            msg = {"username": "u", "content": "abc", "lang": lang, "created_at": None if t is None else f"2024-01-01 {t}"}
            rows.append(("t", 0, offset, dt.datetime(2024, 1, 1, 1, 0), 0, None, json.dumps(msg).encode()))
            offset += 1
        if rows:
            rows.append(rows[-1])  # a record landed twice counts once
        stage = os.path.join(folder, f"_stage{first_offset}_{i}")
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.parquet(stage)
        part = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
        target = os.path.join(folder, f"b{first_offset:04d}_{i:03d}.parquet")
        os.rename(os.path.join(stage, part), target)
        stamp = 1_000_000 + first_offset * 100 + i
        os.utime(target, (stamp, stamp))
    return offset


def run(spark, root, late=True, landed=False):
    records = read_topic_files(spark, os.path.join(root, "in"), max_files_per_trigger=1, starting="earliest")
    if landed:
        posts = os.path.join(root, "posts")
        await_all(spark, [land_posts(records, Sink(path=posts), os.path.join(root, "ck_posts"), available_now=True)], drain=True)
        records = read_topic_files(spark, posts, max_files_per_trigger=1, starting="earliest", schema=LANDED_POST)
    run_aggregates(
        spark,
        records,
        Sink(path=os.path.join(root, "counts")),
        Sink(path=os.path.join(root, "lengths")),
        os.path.join(root, "ck"),
        late_path=os.path.join(root, "late") if late else None,
        available_now=True,
        decoded=landed,
    )


@pytest.mark.parametrize("landed", [False, True])
def test_watermark_trace(spark, scratch, landed):
    write_batches(spark, os.path.join(scratch, "in"), TRACE)
    run(spark, scratch, landed=landed)
    counts = sorted((r.window_start.strftime("%H:%M"), r["count"]) for r in spark.read.parquet(os.path.join(scratch, "counts")).collect())
    # 00:00:20 arrives after the watermark reached 00:01:00, so its window has closed.
    assert counts == [("00:00", 2), ("00:01", 2), ("00:02", 1)]
    lengths = spark.read.parquet(os.path.join(scratch, "lengths"))
    assert sorted(r.window_start.strftime("%H:%M") for r in lengths.collect()) == ["00:00", "00:01", "00:02"]
    late = sorted((r.event_time.strftime("%H:%M:%S"), r.watermark.strftime("%H:%M:%S")) for r in read_late_rows(spark, os.path.join(scratch, "late")).collect())
    assert late == [("00:00:20", "00:01:00"), ("00:00:30", "00:01:00")]


def test_restart_keeps_state(spark, scratch):
    folder = os.path.join(scratch, "in")
    nxt = write_batches(spark, folder, [["00:00:10", None, "09:00:00"]])
    run(spark, scratch, late=False)
    assert not os.path.exists(os.path.join(scratch, "counts")) or spark.read.parquet(os.path.join(scratch, "counts")).count() == 0
    write_batches(spark, folder, [["00:02:00"]], first_offset=nxt)
    run(spark, scratch, late=False)
    counts = [(r.window_start.strftime("%H:%M"), r["count"]) for r in spark.read.parquet(os.path.join(scratch, "counts")).collect()]
    assert counts == [("00:00", 1)]


def test_latest_skips_existing_files(spark, scratch, sf0001):
    import time

    from pulsepost.sources.tables import read_table

    src = read_table(spark, sf0001, "toot_messages")
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)

    def put(df, name):
        stage = os.path.join(scratch, "st_" + name)
        df.coalesce(1).write.parquet(stage)
        part = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
        os.rename(os.path.join(stage, part), os.path.join(folder, name + ".parquet"))

    put(src.limit(10), "old")
    time.sleep(1.5)
    counts = {}
    for starting in ("latest", "earliest"):
        stream = read_topic_files(spark, folder, starting=starting)
        time.sleep(1.5)
        if starting == "latest":
            put(src.limit(3), "new")
        q = (
            stream.writeStream.format("memory")
            .queryName(f"scan_{starting}")
            .option("checkpointLocation", os.path.join(scratch, "ck_" + starting))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        counts[starting] = spark.sql(f"SELECT count(*) FROM scan_{starting}").first()[0]
    assert counts == {"latest": 3, "earliest": 13}


def test_failed_write_fails_the_query_and_replays(spark, scratch):
    import pytest

    from pulsepost.operators.reports import dedupe_series
    from pulsepost.streaming.aggregates import stream_posts, stream_window_counts
    from pulsepost.streaming.queries import await_all, start_aggregate

    write_batches(spark, os.path.join(scratch, "in"), TRACE)
    table = os.path.join(scratch, "table")

    def appender(fail_on):
        def write(batch, epoch_id):
            batch.write.mode("append").parquet(table)
            if epoch_id == fail_on:
                # A made-up sink failure after the rows were written.
                raise RuntimeError("sink unavailable")

        return write

    def run_once(writer):
        records = read_topic_files(spark, os.path.join(scratch, "in"), max_files_per_trigger=1, starting="earliest")
        counts = stream_window_counts(stream_posts(records, ("en",), ["lang"]))
        q = start_aggregate(counts, os.path.join(scratch, "ck"), batch_writer=writer, available_now=True, partitions=2)
        await_all(spark, [q], drain=True)

    with pytest.raises(RuntimeError):
        run_once(appender(fail_on=2))
    run_once(appender(fail_on=-1))
    stored = spark.read.parquet(table)
    got = sorted((r.window_start.strftime("%H:%M"), r["count"]) for r in dedupe_series(stored, "lang").collect())
    assert got == [("00:00", 2), ("00:01", 2), ("00:02", 1)]
    assert stored.count() >= len(got)


def record_files(spark, folder, hours):
    """One made-up record a file, whose broker times are ``hours``."""
    os.makedirs(folder, exist_ok=True)
    for hour in hours:
        row = ("t", 0, hour, dt.datetime(2024, 1, 1, hour), 0, None, b'{"username":"u"}')
        stage = os.path.join(folder, f"_stage{hour}")
        spark.createDataFrame([row, row], TOPIC_RECORD).coalesce(1).write.parquet(stage)
        part = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
        os.rename(os.path.join(stage, part), os.path.join(folder, f"r{hour}.parquet"))


def scan(spark, scratch, **how):
    records = read_topic_files(spark, os.path.join(scratch, "in"), max_files_per_trigger=1, **how)
    scan_topic(records, Sink(path=os.path.join(scratch, "out")), os.path.join(scratch, "ck"), available_now=True).awaitTermination()
    return sorted(r.offset for r in distinct_records(spark.read.parquet(os.path.join(scratch, "out"))).collect())


def test_scan_keeps_records_hours_behind(spark, scratch):
    record_files(spark, os.path.join(scratch, "in"), [9, 6, 10])
    assert scan(spark, scratch, starting="earliest") == [6, 9, 10]


def test_latest_reads_files_that_arrive_during_a_stop(spark, scratch):
    import time

    record_files(spark, os.path.join(scratch, "in"), [1])
    time.sleep(1.1)
    position = os.path.join(scratch, "first_start")
    read_topic_files(spark, os.path.join(scratch, "in"), position=position)
    time.sleep(1.1)
    for hour, seen in ((2, [2]), (3, [2, 3])):
        record_files(spark, os.path.join(scratch, "in"), [hour])
        time.sleep(1.1)  # stopped, and started again with a later clock
        assert scan(spark, scratch, position=position) == seen


def test_published_statuses_read_back_from_the_topic(spark, scratch):
    # Made-up statuses, one of them broken.
    rows = [(k, dt.datetime(2024, 1, 1), "update", '{"content":"c"}' if k else "{") for k in range(4)]
    statuses = spark.createDataFrame(rows, "event_seq long, received_at timestamp, event_type string, status_json string")
    publish_statuses(statuses, os.path.join(scratch, "in"), os.path.join(scratch, "bad"))
    assert scan(spark, scratch, starting="earliest") == [1, 2, 3]
    assert [r.event_seq for r in spark.read.parquet(os.path.join(scratch, "bad")).collect()] == [0]


def test_console_sink_runs(spark, scratch):
    record_files(spark, os.path.join(scratch, "in"), [1])
    records = read_topic_files(spark, os.path.join(scratch, "in"), starting="earliest")
    query = inspect_topic(records, Sink(path="console"), os.path.join(scratch, "ck"), available_now=True)
    query.awaitTermination()
    assert query.exception() is None
