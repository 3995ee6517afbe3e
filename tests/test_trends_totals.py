"""Hashtag trends, totals by level and reports over landed dates, on made-up posts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pulsepost.operators.hashtags import hashtag_trends
from pulsepost.operators.ranking import with_place
from pulsepost.operators.reports import post_totals
from pulsepost.plans import jobs
from pulsepost.plans.sql import reference_sql
from tests.conftest import data_root
from tests.oracle import assert_same


def at(day, hour=12):
    return dt.datetime(2024, 5, day, hour)


def test_trends_across_days_with_gaps(spark):
    rows = [
        (at(1), "ann", ["Cat", "cat", "dog", "", None]), (at(1, 23), "bob", ["CAT"]), (at(2), None, ["dog"]), (at(2), "unknown", ["dog"]),
        (at(5), "ann", ["cat", "dog"]), (at(5), "ann", ["dog"]), (None, "ann", ["cat"]), (at(6), "ann", None), (at(6), "ann", []),
    ]
    found = hashtag_trends(spark.createDataFrame(rows, "event_time timestamp, username string, hashtags array<string>")).collect()
    assert {(r.date.day, r.hashtag): (r.n_posts, r.n_users, r.day_rank, r.change) for r in found} == {
        (1, "cat"): (2, 2, 1, 2), (1, "dog"): (1, 1, 2, 1), (2, "dog"): (2, 1, 1, 1),
        # Nothing was posted on the 4th, so these are not compared with the 2nd.
        (5, "dog"): (2, 1, 1, 2), (5, "cat"): (1, 1, 2, 1),
    }


def test_places_in_groups_that_span_many_ranges(spark):
    # One group holds most rows, and one is NULL.
    rows = spark.range(5000).select(F.when(F.col("id") % 10 < 7, 1).when(F.col("id") % 10 < 9, F.col("id") % 5).alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    found = with_place(rows, "g", [F.desc("v")], "place").collect()
    groups = {}
    for r in found:
        groups.setdefault(r.g, []).append((r.place, r.v))
    assert sum(map(len, groups.values())) == 5000
    for members in groups.values():
        members.sort()
        assert [p for p, _ in members] == list(range(1, len(members) + 1))
        assert [v for _, v in members] == sorted((v for _, v in members), reverse=True)


POSTS = "event_time timestamp, lang string, username string"


def test_totals_cannot_be_mistaken_for_missing_values(spark):
    rows = [(at(1), "en", "ann"), (at(1), None, "ann"), (None, "unknown", None), (None, "en", "unknown"), (at(2), "EN", "bob")]
    found = {tuple(r) for r in post_totals(spark.createDataFrame(rows, POSTS)).collect()}
    assert found == {
        ("day", dt.date(2024, 5, 1), None, 2, 1), ("day", dt.date(2024, 5, 2), None, 1, 1), ("day", None, None, 2, 1),
        ("language", None, "en", 2, 2), ("language", None, "EN", 1, 1), ("language", None, "unknown", 2, 2), ("all", None, None, 5, 3),
    }


def test_totals_of_nothing(spark):
    assert [tuple(r) for r in post_totals(spark.createDataFrame([], POSTS)).collect()] == [("all", None, None, 0, 0)]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_reports_over_landed_dates(spark, name):
    folder = os.path.join(data_root(), name)
    sql = reference_sql("landed_daily_reports")
    assert_same(jobs.landed_daily_reports(spark, folder), folder, sql)
    some = sql.replace("FROM en", "FROM en WHERE CAST(event_time AS DATE) BETWEEN '2026-05-07' AND '2026-05-09'", 1)
    assert_same(jobs.landed_daily_reports(spark, folder, "2026-05-07", "2026-05-09"), folder, some)
    assert jobs.landed_daily_reports(spark, folder, "2030-01-01").count() == 0
