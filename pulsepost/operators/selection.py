"""Choose a text classifier by cross-validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.operators.corpus import unit_hash
from pulsepost.operators.sentiment import evaluate, fit_features, logistic_regression

METRICS = ("accuracy", "f1")


def candidates() -> dict[str, Estimator]:
    """Logistic regressions with three L2 penalties, and multinomial naive Bayes."""
    penalties = {f"lr_{reg}": logistic_regression(reg) for reg in (0.001, 0.01, 0.1)}
    return penalties | {"naive_bayes": NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)}


def with_fold(df: DataFrame, folds: int, seed: int = 42, key: str = "ids") -> DataFrame:
    """Add ``fold``, from 0, by a hash of ``key``: it depends on no partitioning, and rows with equal keys share it."""
    return df.withColumn("fold", F.floor(unit_hash(key, seed, "fold") * folds).cast("int"))


def cross_validated(df: DataFrame, models: Mapping[str, Estimator], folds: int = 3, seed: int = 42) -> dict[str, dict[str, float]]:
    """The mean METRICS of each model over the folds of ``df`` (ids, text_clean, label).

    Vocabulary and idf are fitted on the other folds each time, once for all models,
    so nothing of the fold that is scored enters any part of a model.
    """
    rows = with_fold(df, folds, seed).select("fold", "text_clean", F.col("label").cast("double").alias("label")).persist()
    totals = {name: dict.fromkeys(METRICS, 0.0) for name in models}
    try:
        for fold in range(folds):
            stages, fitting = fit_features(rows.where(F.col("fold") != fold))
            held = PipelineModel(stages=stages).transform(rows.where(F.col("fold") == fold)).select("features", "label").persist()
            for name, model in models.items():
                found = evaluate(model.fit(fitting).transform(held)).first()
                for metric in METRICS:
                    totals[name][metric] += found[metric] / folds
            held.unpersist()
            fitting.unpersist()
    finally:
        rows.unpersist()
    return totals


def best(scores: Mapping[str, Mapping[str, float]], metric: str = "f1") -> str:
    """The model with the highest mean of ``metric``; the first one listed if several have it."""
    return max(scores, key=lambda name: scores[name][metric])
