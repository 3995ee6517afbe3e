"""Window aggregates and reports on small hand-made series."""

import datetime as dt

from pyspark.sql import functions as F

from pulsepost.operators import reports, windows

T0 = dt.datetime(2024, 1, 1, 0, 0, 10)


def posts(spark, rows):
    return spark.createDataFrame(rows, "username string, content string, event_time timestamp, lang string")


def test_mean_length_rules(spark):
    rows = [
        ("ann", "ab", T0, "en"), ("ann", "abcd", T0, "en"), ("ann", None, T0, "en"),
        ("bob", None, T0, "en"),
        ("cy", "<p>é😀</p>", T0, "en"),
        (None, "ab", T0, "en"), ("unknown", "abcd", T0, "en"),
    ]
    got = {r.username: r for r in windows.window_post_lengths(posts(spark, rows)).collect()}
    assert got["ann"].avg_len == 3.0 and got["ann"].n_posts == 3 and got["ann"].n_len == 2
    assert got["bob"].avg_len is None
    assert got["cy"].avg_len == 9.0
    assert got["unknown"].avg_len == 3.0 and len(got) == 4


def test_window_counts_half_open(spark):
    rows = [("a", "x", dt.datetime(2024, 1, 1, 0, 0, 59), "en"), ("a", "x", dt.datetime(2024, 1, 1, 0, 1), "en"),
            ("a", "x", None, "en"), ("a", "x", dt.datetime(2024, 1, 1, 0, 0, 0), None)]
    got = sorted((r.window_start.minute, r.lang, r["count"]) for r in windows.window_counts(posts(spark, rows)).collect())
    assert got == [(0, "en", 1), (0, "unknown", 1), (1, "en", 1)]


def counts_series(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 23, 58), "en", 5),
        (dt.datetime(2024, 1, 1, 23, 59), "en", 2),
        (dt.datetime(2024, 1, 1, 23, 59), "fr", 1),
        (dt.datetime(2024, 1, 2, 0, 0), "en", 4),
    ]
    df = spark.createDataFrame(rows, "window_start timestamp, lang string, count bigint")
    return df.withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 MINUTE"))


def test_daily_reports(spark):
    c = counts_series(spark)
    daily = [(str(r.date), r.lang, r.total_toots, r.post_count) for r in reports.daily_post_counts(c).collect()]
    assert daily == [("2024-01-01", "en", 2, 7), ("2024-01-01", "fr", 1, 1), ("2024-01-02", "en", 1, 4)]
    by_lang = [(str(r.date), r.lang, r.total_toots) for r in reports.daily_by_language(c).collect()]
    assert by_lang == [("2024-01-01", "en", 2), ("2024-01-01", "fr", 1), ("2024-01-02", "en", 1)]
    assert [r.total_windows for r in reports.daily_totals(c).collect()] == [3, 1]
    assert reports.days_covered(c).first().n_days == 2


def lengths_series(spark):
    start = dt.datetime(2024, 1, 1, 10, 0)
    rows = [("ann", 10.0), ("ann", 20.0), ("ann", 30.0), ("ann", 40.0), ("bob", 40.0), ("bob", 50.0), ("bob", None)]
    out, seen = [], {}
    for user, v in rows:
        i = seen.get(user, 0)
        seen[user] = i + 1
        out.append((start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i + 1), user, v))
    return spark.createDataFrame(out, "window_start timestamp, window_end timestamp, username string, avg_len double")


def test_user_and_length_reports(spark):
    ln = lengths_series(spark)
    assert [(r.username, r.toot_count) for r in reports.active_users(ln).collect()] == [("ann", 4)]
    s = reports.length_stats(ln).first()
    assert round(s.moyenne_globale, 4) == 31.6667 and s.nombre_total_mesures == 7
    top = [(r.username, r.avg_len) for r in reports.top_lengths(ln, 2).collect()]
    assert top == [("bob", 50.0), ("bob", 40.0)]
    empty = reports.length_stats(ln.limit(0)).first()
    assert (empty.moyenne_globale, empty.nombre_total_mesures) == (None, 0)


def test_dedupe_series_on_read(spark):
    c = counts_series(spark)
    replayed = c.unionByName(c.filter(F.col("lang") == "en"))
    assert reports.dedupe_series(replayed, "lang").count() == c.count()


def test_batch_reports_job_dedupes_and_replaces(spark, scratch):
    import os

    from pulsepost.plans.jobs import batch_reports
    from pulsepost.sources.folders import read_folder

    counts = counts_series(spark)
    lengths = lengths_series(spark)
    # A replayed micro-batch appends some rows a second time.
    replayed_counts = counts.unionByName(counts.filter(F.col("lang") == "en"))
    replayed_lengths = lengths.unionByName(lengths.filter(F.col("username") == "ann"))
    out = batch_reports(replayed_counts, replayed_lengths, scratch)
    daily = [(str(r.date), r.lang, r.total_toots) for r in out["batch_daily_stats"].collect()]
    assert daily == [("2024-01-01", "en", 2), ("2024-01-01", "fr", 1), ("2024-01-02", "en", 1)]
    assert [(r.username, r.toot_count) for r in out["batch_user_activity"].collect()] == [("ann", 4)]
    assert out["days_covered"].first().n_days == 2
    assert out["length_stats"].first().nombre_total_mesures == 7
    assert [r.username for r in out["top_lengths"].collect()][:2] == ["bob", "bob"]
    stored = read_folder(spark, os.path.join(scratch, "batch_daily_stats"))
    assert stored.count() == 3
    # A second run over a smaller series replaces both tables.
    batch_reports(counts.filter(F.col("lang") == "fr"), lengths.filter(F.col("username") == "bob"), scratch)
    assert read_folder(spark, os.path.join(scratch, "batch_daily_stats")).count() == 1
    assert read_folder(spark, os.path.join(scratch, "batch_user_activity")).count() == 0
