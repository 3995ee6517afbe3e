"""Returning accounts and related hashtags, on made-up posts."""

import datetime as dt

from pulsepost.operators.hashtags import hashtag_pairs, related_hashtags
from pulsepost.operators.retention import account_retention


def test_accounts_that_come_back(spark):
    at = lambda day, hour=0: dt.datetime(2024, 5, day, hour)
    rows = [("ann", at(3)), ("ann", at(1, 23)), ("ann", at(1)), ("bob", at(1)), ("Bob", at(2)), ("bob", None), (None, at(1)), ("Bob", at(2, 5))]
    found = account_retention(spark.createDataFrame(rows, "username string, event_time timestamp"))
    assert {(r.first_day.day, r.days_after): (r.n_users, r.share) for r in found.collect()} == {(1, 0): (2, 1.0), (1, 2): (1, 0.5), (2, 0): (1, 1.0)}
    assert account_retention(found.sparkSession.createDataFrame([], "username string, event_time timestamp")).count() == 0


def test_hashtags_that_go_together(spark):
    rows = [(["Cat", "dog", "cat", "", None],), (["dog", "CAT"],), (["dog"],), (["fish"],), ([],), (None,), ([None, ""],)]
    pairs = hashtag_pairs(spark.createDataFrame(rows, "hashtags array<string>"))
    found = {tuple(r) for r in related_hashtags(pairs).collect()}
    assert found == {("cat", "dog", 2, 1.0, 2 * 4 / (2 * 3)), ("dog", "cat", 2, 2 / 3, 2 * 4 / (2 * 3))}
    assert related_hashtags(pairs.limit(0)).count() == 0
