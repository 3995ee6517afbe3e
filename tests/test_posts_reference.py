"""Topic queries against the reference SQL, on the sf0.01 and odd tables."""

import pytest

from pulsepost.plans import posts
from pulsepost.plans.sql import available, reference_sql
from tests.oracle import assert_same

POST_QUERIES = [n for n in available() if hasattr(posts, n)]


@pytest.mark.parametrize("name", POST_QUERIES)
def test_matches_reference_sf001(spark, sf001, name):
    assert_same(getattr(posts, name)(spark, sf001), sf001, reference_sql(name), digits=6)


@pytest.mark.parametrize("name", POST_QUERIES)
def test_matches_reference_odd(spark, odd, name):
    assert_same(getattr(posts, name)(spark, odd), odd, reference_sql(name), digits=6)


def test_sketch_bounds(spark, sf001):
    from pyspark.sql import functions as F

    from pulsepost.functions.text import code_points
    from pulsepost.functions.time import utc_date

    users = {r.date: r.approx_users for r in posts.approx_daily_users(spark, sf001).collect()}
    timed = posts.timed_posts(spark, sf001, ("en",), ["username", "content"])
    exact = {
        r.date: r.n
        for r in timed.groupBy(utc_date("event_time").alias("date")).agg(F.countDistinct("username").alias("n")).collect()
    }
    assert users.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(users[d] - n) <= max(1, 0.05 * n)

    q = {r.date: r for r in posts.approx_length_quantiles(spark, sf001).collect()}
    lengths = timed.filter(F.col("content").isNotNull()).select(utc_date("event_time").alias("date"), code_points("content").alias("n"))
    by_day = {}
    for r in lengths.collect():
        by_day.setdefault(r.date, []).append(r.n)
    for d, values in by_day.items():
        values.sort()
        assert q[d].n_posts == len(values)
        for quantile, got in ((0.5, q[d].p50), (0.9, q[d].p90)):
            target = quantile * len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values)) + 1


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    from pyspark.sql import functions as F

    from pulsepost.plans import jobs

    def snapshot():
        out = []
        for df in (posts.daily_english_activity(spark, sf0001), jobs.flattened_updates(spark, sf0001), posts.event_times(spark, sf0001)):
            cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
            out.append(sorted(map(repr, df.select(*cols).collect())))
        return out

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_windows_from_landed_table(spark, sf001, scratch):
    from pyspark.sql import functions as F

    import os

    from pulsepost.operators import windows
    from pulsepost.plans import jobs

    path = os.path.join(scratch, "landed")
    jobs.land_posts(posts.landed_posts(spark, sf001), path)
    landed = posts.landed_posts_table(spark, path)
    from_landed = windows.window_counts(landed.select("event_time", "lang"))
    from_raw = posts.english_window_counts(spark, sf001)
    assert sorted(map(tuple, from_landed.collect())) == sorted(map(tuple, from_raw.collect()))

    one_day = posts.landed_posts_table(spark, path, first_date="2026-05-07", last_date="2026-05-07")
    plan = one_day.select("event_time", "lang")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    days = {r.d for r in one_day.select(F.to_date("event_time").alias("d")).distinct().collect()}
    assert {str(d) for d in days} <= {"2026-05-07"}
