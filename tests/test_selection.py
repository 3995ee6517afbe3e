"""Choosing the sentiment classifier by cross-validation."""

import os

from pyspark.sql import functions as F

from pulsepost.operators import selection, sentiment
from pulsepost.plans import jobs


def corpus(spark, rows):
    return spark.createDataFrame(rows, "ids long, text_clean string, label int")


def test_folds_keep_equal_ids_together(spark):
    rows = spark.range(3000).select((F.col("id") % 900).alias("ids"))
    first = {tuple(r) for r in selection.with_fold(rows, 3).distinct().collect()}
    again = {tuple(r) for r in selection.with_fold(rows.repartition(7), 3).distinct().collect()}
    assert first == again and len(first) == 900
    sizes = [sum(f == k for _, f in first) for k in range(3)]
    assert min(sizes) > 240


def test_nothing_of_a_fold_enters_its_models(spark):
    # Made-up texts whose one word is known only to rows of the same id, which share a fold.
    rows = [(k // 2, f"word{'abcdefghij'[k // 2 % 10]}{'abcdefghij'[k // 20 % 10]}x{'abc'[k // 200]}", k // 2 % 2) for k in range(400)]
    scores = selection.cross_validated(corpus(spark, rows), selection.candidates())
    assert all(abs(s["accuracy"] - 0.5) < 0.15 for s in scores.values())


def test_winner_is_fitted_on_the_training_side_and_saved(spark, scratch):
    # Made-up texts: two words tell the labels apart; one row in ten has the wrong label.
    rows = [(k, ("good " if k % 2 else "bad ") + f"filler {'xyzuvw'[k % 6] * 3}", (k % 2) ^ (k % 10 == 0)) for k in range(300)]
    sided = corpus(spark, rows).withColumn("side", F.when(F.col("ids") % 5 == 4, "test").otherwise("train"))
    for _ in range(2):  # the second run replaces the saved model
        found = {r.candidate: r for r in jobs.select_model(sided, os.path.join(scratch, "m")).collect()}
    assert list(found) == ["lr_0.001", "lr_0.01", "lr_0.1", "naive_bayes"]
    (winner,) = [r for r in found.values() if r.chosen]
    assert winner.cv_f1 == max(r.cv_f1 for r in found.values()) and winner.cv_accuracy > 0.85
    assert all((r.test_f1 is None) != r.chosen for r in found.values())
    model = sentiment.load_model(os.path.join(scratch, "m"))
    test = sentiment.evaluate(sentiment.score(model, sided.where("side = 'test'"), clean=False)).first()
    assert (test.accuracy, test.f1) == (winner.test_accuracy, winner.test_f1)


def test_quality_on_the_corpus(spark, sf001):
    rows = jobs.model_selection_query(spark, sf001).collect()
    assert [r.cv_accuracy for r in rows if r.chosen][0] >= 0.70
