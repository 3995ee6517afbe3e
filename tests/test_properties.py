"""Properties: decode inverts encode, windows add up, splits survive repartitioning, a planted signal is learnt."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsepost.operators import corpus, sentiment
from pulsepost.operators.ingest import decode_posts, encode_posts
from pulsepost.plans import corpus as corpus_plans
from pulsepost.plans import posts
from pulsepost.schemas import MESSAGE

text = st.one_of(st.none(), st.text(max_size=40))
record = st.tuples(text, text, text, text, st.one_of(st.none(), st.lists(st.text(max_size=8), max_size=4)))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(record, min_size=1, max_size=40))
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, MESSAGE).withColumn("offset", F.monotonically_increasing_id())
    enc = encode_posts(df, keep=["offset"]).withColumn("partition", F.lit(0))
    back = decode_posts(enc, schema=MESSAGE).drop("partition")
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    want = sorted((tuple(r) for r in df.select("offset", *MESSAGE.fieldNames()).collect()), key=repr)
    assert got == want


def test_window_counts_add_up_to_timed_posts(spark, sf001):
    total = posts.english_window_counts(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == posts.timed_posts(spark, sf001, ("en",), ["lang"]).count()
    lengths = posts.english_post_lengths(spark, sf001).agg(F.sum("n_posts")).first()[0]
    assert lengths == total


def test_split_survives_repartitioning(spark, sf001):
    rows = corpus_plans.clean_rows(spark, sf001)
    a = corpus.split_sides(rows).select("ids", "side").distinct().collect()
    b = corpus.split_sides(rows.repartition(11, "label")).select("ids", "side").distinct().collect()
    assert sorted(a) == sorted(b)


def test_model_learns_a_planted_signal(spark):
    # Made-up texts: the label is carried by one planted word among noise words.
    noise = ["tree", "blue", "table", "walk", "rain", "paper", "door", "lamp"]
    rows = []
    for i in range(240):
        label = i % 2
        words = [noise[(i * 7 + k) % len(noise)] for k in range(5)]
        words.insert(i % 5, "splendid" if label else "dreadful")
        rows.append((i, label, " ".join(words)))
    df = spark.createDataFrame(rows, "ids bigint, label int, text_clean string")
    train, test = corpus.train_test(df)
    model = sentiment.train(train)
    m = sentiment.evaluate(sentiment.score(model, test, "text_clean", clean=False)).first()
    assert m.accuracy == 1.0
    coef = {r.term: r.coefficient for r in sentiment.coefficients(model).collect()}
    assert coef["splendid"] > 0 > coef["dreadful"]
