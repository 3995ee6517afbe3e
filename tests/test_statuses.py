"""The table of current statuses, kept up to date in one or in many runs."""

import datetime as dt
import itertools
import json
import os

import pytest

from pulsepost.plans import jobs
from pulsepost.plans.sql import reference_sql
from pulsepost.sources.snapshots import read_snapshot, write_snapshot
from tests.oracle import assert_same

FEED = "event_seq long, received_at timestamp, event_type string, status_json string"


def status(i, content, **more):
    return json.dumps({"id": i, "content": content, "account": {"username": "ann"}, "tags": [{"name": "a"}], **more})


# A made-up feed: edits before and after redeliveries, deletions before and after versions, broken texts.
EVENTS = [
    ("update", status("1", "first")), ("status.update", status("1", "edited")), ("update", status("1", "first")),
    ("update", status("2", "gone")), ("delete", "2"), ("status.update", status("2", "too late")),
    ("delete", "3"), ("update", status("3", "never seen")), ("update", status("4", "kept")), ("update", status("4", "kept")),
    ("update", "{"), ("update", '{"content": "no id"}'), ("status.update", "[1]"), ("other", status("5", "ignored")), ("delete", "99"),
    ("status.update", status(6, None, language="de")), ("update", ""),
]
WANT = {"1": (2, True, "edited", "unknown"), "4": (10, False, "kept", "unknown"), "6": (16, True, None, "de")}


def feed(spark, events=EVENTS):
    return spark.createDataFrame([(k, dt.datetime(2024, 1, 1), *e) for k, e in enumerate(events, 1)], FEED)


def told(table):
    return {r.status_id: (r.event_seq, r.edited, r.content, r.lang) for r in table.collect()}


def test_one_run(spark, scratch):
    table = jobs.apply_status_events(feed(spark), f"{scratch}/t", f"{scratch}/bad")
    assert told(table) == WANT
    assert sorted(r.event_seq for r in spark.read.parquet(f"{scratch}/bad").collect()) == [11, 12, 13, 17]
    stored = read_snapshot(spark, f"{scratch}/t")
    # Deleted statuses leave nothing but their ids.
    assert {(r.status_id, r.content, r.username) for r in stored.where("deleted").collect()} == {(i, None, None) for i in ("2", "3", "99")}


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_parts_in_any_order_give_the_same_table(spark, scratch, order):
    whole = feed(spark)
    for part in order:
        table = jobs.apply_status_events(whole.where(f"event_seq % 3 = {part}"), f"{scratch}/t", f"{scratch}/bad")
    assert told(table) == WANT
    assert told(jobs.apply_status_events(whole.where("event_seq < 9"), f"{scratch}/t", f"{scratch}/bad")) == WANT


def test_a_failed_write_leaves_the_table_as_it_was(spark, scratch):
    write_snapshot(spark.range(3), f"{scratch}/t")
    os.makedirs(f"{scratch}/t/version=2")  # what a job that broke off left behind
    assert read_snapshot(spark, f"{scratch}/t").count() == 3
    write_snapshot(read_snapshot(spark, f"{scratch}/t").where("id > 0"), f"{scratch}/t")
    assert read_snapshot(spark, f"{scratch}/t").count() == 2
    assert read_snapshot(spark, f"{scratch}/none") is None


@pytest.mark.parametrize("name", ["sf0001", "sf001", "odd"])
def test_matches_reference(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same(jobs.current_statuses_query(spark, folder), folder, reference_sql("current_statuses"))
