"""Queries over the labelled corpus, the text features and the sentiment model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsepost.functions.text import sentiment_name
from pulsepost.functions.time import utc_date
from pulsepost.operators import corpus, features, sentiment
from pulsepost.operators.ingest import decode_posts, filter_language, with_event_time
from pulsepost.plans.posts import topic_records
from pulsepost.sources.tables import read_table
from pulsepost.sources.topic import distinct_records

CORPUS_TABLE = "sentiment_corpus"
PROBE_TABLE = "probe_texts"


def corpus_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CORPUS_TABLE)


def binary_labels(spark: SparkSession, folder: str) -> DataFrame:
    """ids, target and the binary label of every corpus row, repeats kept."""
    return corpus.with_label(corpus_rows(spark, folder)).select("ids", "target", "label")


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per binary label before any cleaning, repeats counted each time."""
    return corpus.label_distribution(binary_labels(spark, folder))


def cleaned_text(spark: SparkSession, folder: str) -> DataFrame:
    """ids, the raw text and the text after the cleaning rule, one row per corpus row."""
    return corpus.with_clean_text(corpus_rows(spark, folder)).select("ids", "text", "text_clean")


def prepare(df: DataFrame) -> DataFrame:
    """Label, clean and drop empty text: ids, label, text_clean."""
    labelled = corpus.with_clean_text(corpus.with_label(df))
    return corpus.drop_empty(labelled).select("ids", "label", "text_clean")


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled corpus rows whose cleaned text is not empty: ids, label, text_clean."""
    return prepare(corpus_rows(spark, folder))


def sampled_rows(spark: SparkSession, folder: str, fraction: float = 0.0625, cap: int = 100_000) -> DataFrame:
    """The seeded, capped sample of the cleaned corpus the training job starts from."""
    return corpus.capped_sample(clean_rows(spark, folder), fraction, cap)


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned corpus row with its side, 'train' or 'test' (80/20 by hashed id)."""
    return corpus.split_sides(clean_rows(spark, folder))


def token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned corpus rows split into lower-case words."""
    return features.tokens(clean_rows(spark, folder)).select("ids", "label", "words")


def stop_word_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Word lists without the English stop words."""
    return features.remove_stop_words(token_rows(spark, folder)).select("ids", "label", "filtered_words")


def vocabulary_rows(spark: SparkSession, folder: str, vocab_size: int = 10_000) -> DataFrame:
    """The ranked vocabulary of the cleaned corpus."""
    return features.vocabulary(stop_word_rows(spark, folder), vocab_size=vocab_size)


def idf_rows(spark: SparkSession, folder: str, vocab_size: int = 10_000) -> DataFrame:
    """Document frequency and idf of each vocabulary term over the cleaned corpus."""
    return features.idf_weights(stop_word_rows(spark, folder), vocab_size=vocab_size)


def probe_words(spark: SparkSession, folder: str) -> DataFrame:
    """Probe sentences cleaned, tokenised and stop-worded; NULL text has no row."""
    probes = corpus.with_clean_text(read_table(spark, folder, PROBE_TABLE)).filter(F.col("text_clean").isNotNull())
    return features.remove_stop_words(features.tokens(probes)).select("probe_id", "filtered_words")


def probe_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF rows of the probes under the corpus vocabulary and idf."""
    return features.tf_idf_rows(probe_words(spark, folder), idf_rows(spark, folder), "probe_id")


# Model -----------------------------------------------------------------------

_MODELS: dict[tuple, PipelineModel] = {}


def trained_model(spark: SparkSession, folder: str, fraction: float = 1.0, cap: int | None = 100_000) -> PipelineModel:
    """The classifier fitted on the training side of the (sampled) cleaned corpus.

    Fitted models are remembered per session, folder and parameters, so the
    queries that score with the same model do not refit it.
    """
    key = (spark.sparkContext.applicationId, folder, fraction, cap)
    if key not in _MODELS:
        rows = clean_rows(spark, folder)
        if fraction < 1.0 or cap is not None:
            rows = corpus.capped_sample(rows, fraction, cap)
        train, _ = corpus.train_test(rows)
        _MODELS[key] = sentiment.train(train)
    return _MODELS[key]


def model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted coefficient of each vocabulary term, and the intercept as term NULL."""
    train, _ = corpus.train_test(clean_rows(spark, folder))
    key = (spark.sparkContext.applicationId, folder, "split-only")
    if key not in _MODELS:
        _MODELS[key] = sentiment.train(train)
    return sentiment.coefficients(_MODELS[key])


def heldout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the test side with the model fitted on the training side."""
    model_coefficients(spark, folder)
    model = _MODELS[(spark.sparkContext.applicationId, folder, "split-only")]
    _, test = corpus.train_test(clean_rows(spark, folder))
    return sentiment.score(model, test, "text_clean", clean=False).select("ids", "label", "prediction", "probability")


def post_scores(spark: SparkSession, folder: str) -> DataFrame:
    """English posts with content, each scored once with the full-corpus model."""
    posts = filter_language(decode_posts(topic_records(spark, folder))).filter(F.col("content").isNotNull())
    posts = distinct_records(posts.select("topic", "partition", "offset", "username", "content", "created_at"))
    posts = with_event_time(posts)
    scored = sentiment.score(trained_model(spark, folder), posts, "content", clean=True)
    return scored.select(
        "partition",
        "offset",
        "username",
        "event_time",
        F.col("prediction").alias("sentiment_label"),
        sentiment_name("prediction").alias("sentiment"),
        "probability",
    )


def daily_sentiment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of English posts scored positive per UTC day."""
    s = post_scores(spark, folder).filter(F.col("event_time").isNotNull())
    return (
        s.groupBy(utc_date("event_time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.sum(F.when(F.col("sentiment_label") == 1, 1).otherwise(0)).cast("bigint").alias("n_positive"),
        )
        .withColumn("positive_share", F.col("n_positive") / F.col("n_posts"))
        .orderBy("date")
    )
