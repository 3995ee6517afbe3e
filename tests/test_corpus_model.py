"""Corpus preparation, features, metrics and the model, on small made-up rows and the tables."""

import os

import pytest
from pyspark.sql import functions as F

from pulsepost.functions.text import clean_text
from pulsepost.operators import corpus, features, sentiment
from pulsepost.plans import corpus as corpus_plans
from pulsepost.sources.csv import read_labelled_csv, write_labelled_csv
from pulsepost.sources.tables import read_table


def test_clean_text_rules(spark):
    cases = {
        "@bob I don't like it http://x.co/a!": " I dont like it ",
        "café 2day #win": "caf day win",
        "HTTP://X.CO": "HTTPXCO",
        "a@b.com": "acom",
        "<p>hi &amp; bye</p>": "phi amp byep",
        "12345": "",
        "@a @b": " ",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "text string")
    got = {r.text: r.c for r in df.select("text", clean_text("text").alias("c")).collect()}
    assert {k: got[k] for k in cases} == cases and got[None] is None
    kept = corpus.drop_empty(df.withColumn("text_clean", clean_text("text")))
    assert sorted(r.text for r in kept.collect()) == sorted(k for k, v in cases.items() if v != "")


def test_labels(spark):
    df = spark.createDataFrame([(0,), (4,), (2,), (None,)], "target int")
    assert [r.label for r in corpus.with_label(df).collect()] == [0, 1, 1, 1]


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([(" A  b ",), ("   ",), ("I dont like not this",)], "text_clean string")
    words = [r.words for r in features.tokens(df).collect()]
    assert words[0] == ["", "a", "", "b"] and words[1] == []
    filtered = [r.filtered_words for r in features.remove_stop_words(features.tokens(df)).collect()]
    assert filtered[2] == ["dont", "like"]
    assert len(features.english_stop_words()) == 181


def test_vocabulary_ties_and_idf(spark):
    docs = spark.createDataFrame([(["a", "b", "c"],), (["a", "b"],), (["a", "z"],)], "filtered_words array<string>")
    vocab = features.vocabulary(docs, vocab_size=3)
    assert [(r.term, r.term_count, r.term_index) for r in vocab.collect()] == [("a", 3, 0), ("b", 2, 1), ("c", 1, 2)]
    idf = {r.term: round(r.idf, 6) for r in features.idf_weights(docs, vocab_size=3).collect()}
    assert idf == {"a": 0.0, "b": 0.287682, "c": 0.693147}


def test_empty_text_has_no_words_to_score(spark):
    # Texts with a double space hold an empty token, here only in class 1.
    rows = [(f"good  w{k}", 1) for k in range(8)] + [(f"bad w{k}", 0) for k in range(8)]
    model = sentiment.train(spark.createDataFrame(rows, "text_clean string, label int"))
    texts = spark.createDataFrame([("",), ("neverlearned",)], "t string")
    empty, unknown = (r.probability for r in sentiment.score(model, texts, "t", clean=False).collect())
    assert empty == unknown


def test_weighted_f1(spark):
    rows = [(1, 1.0)] * 5 + [(1, 0.0)] + [(0, 0.0)] * 2 + [(0, 1.0)] * 2
    m = sentiment.evaluate(spark.createDataFrame(rows, "label int, prediction double")).first()
    assert m.n == 10 and round(m.accuracy, 6) == 0.7 and round(m.f1, 6) == 0.690110


def test_sample_and_split_do_not_depend_on_partitioning(spark, sf001):
    rows = corpus_plans.clean_rows(spark, sf001)
    a = corpus.capped_sample(rows, 0.5, None).select("ids").collect()
    b = corpus.capped_sample(rows.repartition(7), 0.5, None).select("ids").collect()
    assert sorted(a) == sorted(b)
    n = rows.count()
    assert abs(len(a) / n - 0.5) < 0.05
    capped = corpus.capped_sample(rows, 0.5, 100)
    assert capped.count() == 100
    sided = corpus.split_sides(rows)
    assert sided.count() == n
    by_side = sided.groupBy("ids").agg(F.countDistinct("side").alias("k"))
    assert by_side.filter("k > 1").count() == 0
    share = sided.filter("side = 'train'").count() / n
    assert abs(share - 0.8) < 0.03


def test_csv_round_trip(spark, odd, scratch):
    # The odd table holds NULLs, empty strings, quotes and repeated rows.
    src = read_table(spark, odd, "sentiment_corpus")
    path = os.path.join(scratch, "corpus")
    write_labelled_csv(src, path)
    back = read_labelled_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


def test_model_learns_and_reloads(spark, sf001, scratch):
    model = corpus_plans.trained_model(spark, sf001)
    _, test = corpus.train_test(corpus_plans.clean_rows(spark, sf001))
    scored = sentiment.score(model, test, "text_clean", clean=False)
    assert sentiment.evaluate(scored).first().accuracy >= 0.70
    assert scored.filter((F.col("prediction") == 1) != (F.col("probability") > 0.5)).count() == 0
    path = os.path.join(scratch, "model")
    sentiment.save_model(model, path)
    sentiment.save_model(model, path)
    loaded = sentiment.load_model(path)
    probes = read_table(spark, sf001, "probe_texts")
    a = {r.probe_id: (r.prediction, r.probability) for r in sentiment.score(model, probes, "text").collect()}
    b = {r.probe_id: (r.prediction, r.probability) for r in sentiment.score(loaded, probes, "text").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert a[k][1] == b[k][1] or a[k][1] == pytest.approx(b[k][1], rel=1e-12)
    nulls = [k for k, v in a.items() if v[0] is None]
    assert len(nulls) == probes.filter(F.col("text").isNull()).count()


def test_keyless_sample_split_and_empty_tokens(spark, sf001):
    rows = corpus_plans.clean_rows(spark, sf001)
    n = rows.count()
    assert corpus.capped_sample(rows, 0.5, 10, key=None).count() == 10
    train, test = corpus.train_test(rows, key=None)
    assert train.count() + test.count() == n
    df = spark.createDataFrame([(" A  b ",)], "text_clean string")
    assert features.tokens(df, drop_empty_tokens=True).first().words == ["a", "b"]


def test_capped_sample_equals_sorted_cut(spark, sf001):
    rows = corpus_plans.clean_rows(spark, sf001)
    for cap in (1, 37, 500):
        got = corpus.capped_sample(rows, 0.9, cap)
        assert got.count() == cap
        u = corpus.unit_hash("ids", 42, "sample")
        want = rows.withColumn("_u", u).filter("_u < 0.9").orderBy("_u", "ids", "label", "text_clean").limit(cap).drop("_u")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        again = corpus.capped_sample(rows.repartition(5), 0.9, cap)
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))


def test_empty_text_has_no_tokens(spark):
    df = spark.createDataFrame([("",), ("a",)], "text_clean string")
    assert [r.words for r in features.tokens(df).collect()] == [[], ["a"]]


def test_daily_share_adds_up_to_scored_posts(spark, sf0001):
    scores = corpus_plans.post_scores(spark, sf0001)
    daily = corpus_plans.daily_sentiment_share(spark, sf0001).collect()
    timed = scores.filter(F.col("event_time").isNotNull())
    assert sum(r.n_posts for r in daily) == timed.count()
    assert sum(r.n_positive for r in daily) == timed.filter(F.col("sentiment_label") == 1).count()
    assert all(0 <= r.positive_share <= 1 for r in daily)
    assert scores.filter((F.col("sentiment_label") == 1) != (F.col("probability") > 0.5)).count() == 0
    assert scores.groupBy("partition", "offset").count().filter("count > 1").count() == 0
