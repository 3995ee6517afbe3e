"""Repairing stored window series from the full topic."""

import datetime as dt
import json

from pulsepost.plans.jobs import repair_series
from pulsepost.plans.posts import english_series, english_window_avg_length, english_window_counts
from pulsepost.schemas import TOPIC_RECORD
from pulsepost.sources.snapshots import read_snapshot, write_snapshot


def window(minute, key, value):
    start = dt.datetime(2024, 1, 1, 0, minute)
    return start, start + dt.timedelta(minutes=1), key, value


def test_repair_replaces_both_series_and_lists_what_was_missing(spark, scratch):
    # Made-up series: one window lost a late post, one was never closed, one was stored twice.
    count, length = "window_start timestamp, window_end timestamp, lang string, count bigint", "window_start timestamp, window_end timestamp, username string, avg_len double"
    true = spark.createDataFrame([window(1, "en", 5), window(2, "en", 3), window(3, "en", 1)], count)
    lengths = spark.createDataFrame([window(1, "ann", 2.5), window(3, "ann", None)], length)
    write_snapshot(spark.createDataFrame([window(1, "en", 4), window(2, "en", 3), window(2, "en", 3)], count), f"{scratch}/c")
    write_snapshot(lengths.limit(1), f"{scratch}/l")
    missing = repair_series(f"{scratch}/c", f"{scratch}/l", true, lengths)
    assert sorted(tuple(r)[2:] for r in missing.collect()) == [("en", 0, 1, 1), ("en", 4, 5, 1)]
    assert sorted(map(tuple, read_snapshot(spark, f"{scratch}/c").collect())) == sorted(map(tuple, true.collect()))
    assert read_snapshot(spark, f"{scratch}/l").count() == 2
    assert repair_series(f"{scratch}/c", f"{scratch}/l", true, lengths).count() == 0


def test_repair_before_anything_was_stored(spark, scratch):
    true = spark.createDataFrame([window(1, "en", 5)], "window_start timestamp, window_end timestamp, lang string, count bigint")
    assert [r.missing for r in repair_series(f"{scratch}/c", f"{scratch}/l", true, true).collect()] == [5]


def test_both_series_from_one_pass_equal_those_read_apart(spark, scratch):
    # Made-up posts: a user with two in a minute, one without name or content, one in French, and a record landed twice.
    posts = [("ann", "ab", "en", 1), ("ann", "abcd", "en", 1), ("bob", "a", "en", 1), (None, None, "en", 2), ("eve", "abc", "fr", 3)]
    values = [json.dumps({"username": u, "content": c, "lang": lang, "created_at": f"2024-01-01 00:0{m}:00"}).encode() for u, c, lang, m in posts]
    rows = [("t", 0, k, dt.datetime(2024, 1, 1), 0, None, v) for k, v in enumerate(values)]
    spark.createDataFrame(rows + rows[:1], TOPIC_RECORD).write.parquet(f"{scratch}/toot_messages.parquet")
    apart = english_window_counts(spark, scratch), english_window_avg_length(spark, scratch)
    for together, alone in zip(english_series(spark, scratch), apart, strict=True):
        assert together.dtypes == alone.dtypes
        assert sorted(map(str, together.collect())) == sorted(map(str, alone.collect()))
    assert sorted(r["count"] for r in apart[0].collect()) == [1, 3]
