"""Decoding, event time, quarantine, flattening and encoding on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from pulsepost.functions.time import format_utc_created_at, parse_event_time
from pulsepost.operators.ingest import (
    decode_posts,
    encode_posts,
    filter_language,
    flatten_statuses,
    naming_language,
    quarantine_records,
)
from pulsepost.schemas import MESSAGE, WIDE


def records(spark, payloads):
    rows = [("t", 0, i, None if p is None else p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


def test_decode_tolerates_bad_payloads(spark):
    payloads = [
        '{"username": "a", "content": 7, "lang": "en", "created_at": "x", "extra": 1}',
        "{'username': 'a', 'lang': 'en'}",
        '{"username": None}',
        '[{"username": "a"}]',
        "",
        None,
        '{"username": "\\u00e9\\ud83d\\ude00"}',
        '{"username": "a"',
    ]
    got = {r.offset: r for r in decode_posts(records(spark, payloads)).collect()}
    assert (got[0].username, got[0].content, got[0].lang) == ("a", "7", "en")
    for i in (1, 2, 3, 4, 5, 7):
        assert (got[i].username, got[i].content, got[i].lang, got[i].created_at) == (None,) * 4
    assert got[6].username == "é😀"


def test_decode_wide_keeps_hashtags(spark):
    payloads = ['{"hashtags": ["a", "A", "a"], "favourites": 5}', '{"hashtags": []}', '{"username": "x"}']
    got = {r.offset: r for r in decode_posts(records(spark, payloads), schema=WIDE).collect()}
    assert got[0].hashtags == ["a", "A", "a"] and got[0].favourites == "5"
    assert got[1].hashtags == []
    assert got[2].hashtags is None


def test_quarantine_reasons(spark):
    payloads = [None, "", "{'a': 1}", "[1, 2]", "null", '"s"', "5", '{"a": 1}', "{}", '{"a"']
    got = {r.offset: r.reason for r in quarantine_records(records(spark, payloads)).collect()}
    assert got == {0: "null", 1: "empty", 2: "not_json", 3: "not_object", 4: "not_object", 5: "not_object", 6: "not_object", 9: "not_json"}


def test_parse_event_time(spark):
    cases = {
        "2026-05-04 09:53:20+05:30": dt.datetime(2026, 5, 4, 4, 23, 20),
        "2024-03-01 12:00:05+02:00": dt.datetime(2024, 3, 1, 10, 0, 5),
        "2026-05-04T12:00:05.123Z": dt.datetime(2026, 5, 4, 12, 0, 5, 123000),
        "2026-05-04 12:00:05": dt.datetime(2026, 5, 4, 12, 0, 5),
        "2026-05-04 12:00:05.123456+00:00": dt.datetime(2026, 5, 4, 12, 0, 5, 123456),
        "None": None,
        "": None,
        "not a time": None,
        "04/05/2026 12:00": None,
        "2026-13-04 12:00:05": None,
        "2026-05-04 12:00:05\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_event_time("t").alias("ts")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_filter_language_is_exact(spark):
    df = spark.createDataFrame([("en",), ("EN",), ("en-GB",), (None,), ("unknown",), ("fr",)], "lang string")
    assert [r.lang for r in filter_language(df).collect()] == ["en"]
    assert filter_language(df, None).count() == 6
    assert sorted(r.lang for r in filter_language(df, ["en", "fr"]).collect()) == ["en", "fr"]


def test_flatten_statuses(spark):
    statuses = [
        (1, '{"account": {"username": "ann"}, "content": "<p>hi</p>", "created_at": "2026-05-04T12:00:05.123Z", "tags": [{"name": "a"}, {"name": "A"}, {"name": "a"}]}'),
        (2, '{"account": {"username": "bob"}, "language": null, "created_at": "2026-05-04T12:00:05Z", "tags": []}'),
        (3, '{"language": "EN", "created_at": "bad"}'),
        (4, '{"account": '),
        (5, ""),
    ]
    df = spark.createDataFrame(statuses, "event_seq bigint, status_json string")
    got = {r.event_seq: r for r in flatten_statuses(df, keep=["event_seq"]).collect()}
    assert (got[1].username, got[1].lang, got[1].created_at, got[1].hashtags) == (
        "ann", "unknown", "2026-05-04 12:00:05.123000+00:00", ["a", "A", "a"])
    assert (got[2].lang, got[2].created_at, got[2].hashtags) == (None, "2026-05-04 12:00:05+00:00", [])
    assert (got[3].username, got[3].lang, got[3].created_at, got[3].hashtags) == (None, "EN", None, None)
    for i in (4, 5):
        assert not got[i].parsed and got[i].username is None and got[i].lang is None


def test_encode_then_decode_round_trips(spark):
    # Made-up posts with quotes, backslashes, non-ASCII and NULLs.
    rows = [
        ("ann", 'say "hi" \\ there', "en", "2026-05-04 12:00:05+00:00", ["x", "X"]),
        (None, None, None, None, None),
        ("zoë", "é😀\n\ttab", "fr", None, []),
    ]
    df = spark.createDataFrame(rows, MESSAGE).withColumn("id", F.monotonically_increasing_id())
    enc = encode_posts(df, keep=["id"]).withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)).withColumn("offset", F.col("id"))
    back = decode_posts(enc, schema=MESSAGE)
    got = sorted((tuple(r)[3:] for r in back.collect()), key=repr)
    want = sorted((tuple(r) for r in df.drop("id").collect()), key=repr)
    assert got == want


def test_only_one_whole_object_decodes(spark):
    # Made-up payloads: text after the object, a second object, a repeated key.
    payloads = ['{"username":"a"} junk', '{"username":"a"},{"username":"b"}', '{"username":"a","username":"b"}', '{"other":1}', '{"username":"a"}]', "5"]
    rows = records(spark, payloads)
    assert [r.username for r in decode_posts(rows).orderBy("offset").collect()][:2] == [None, None]
    assert decode_posts(rows).where("offset = 2").first().username in ("a", "b")
    assert {r.offset: r.reason for r in quarantine_records(rows).collect()} == {0: "not_json", 1: "not_json", 4: "not_json", 5: "not_object"}
    statuses = rows.select("offset", F.col("value").cast("string").alias("status_json"))
    assert [r.parsed for r in flatten_statuses(statuses, keep=["offset"]).orderBy("offset").collect()] == [False, False, True, True, False, False]


def test_created_at_text_across_a_clock_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = spark.range(1).select(format_utc_created_at(F.timestamp_micros(F.lit(1793514600000000)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert text == "2026-11-01 06:30:00+00:00"


def test_payloads_in_other_languages_are_left_out_before_decoding(spark):
    # Made-up payloads; JSON may write any letter as an escape, in either case.
    payloads = ['{"lang": "en"}', '{"lang":"\\u0065n"}', '{"lang": "e\\u006E"}', '{"lang": "fr"}', '{"lang": "EN"}', '{"lang": "fr", "username": "en"}', "", None]
    rows = records(spark, payloads)
    assert sorted(r.offset for r in naming_language(rows).collect()) == [0, 1, 2, 5]
    assert sorted(r.offset for r in filter_language(decode_posts(naming_language(rows))).collect()) == [0, 1, 2]
    assert naming_language(rows, None).count() == naming_language(rows, ["en-GB"]).count() == len(payloads)
    # A bare true decodes to the text 'true'.
    assert filter_language(decode_posts(naming_language(records(spark, ['{"lang": true}']), ["true"])), ["true"]).count() == 1
