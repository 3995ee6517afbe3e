"""The batch jobs: publish statuses, land decoded posts, daily reports, train and predict.

Each job takes its inputs as DataFrames or paths and writes its outputs
itself; the ``*_query`` functions run a job over the tables of a data folder
with outputs in a new run folder under the shared root, and return a table
the job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsepost.functions.text import sentiment_name
from pulsepost.operators import corpus, reports, selection, sentiment, statuses
from pulsepost.operators.ingest import decode_posts, encode_posts, flatten_statuses
from pulsepost.plans.corpus import clean_rows, cleaned_text, prepare, split_rows, trained_model
from pulsepost.plans.posts import active_users, bad_messages, english_window_avg_length, english_window_counts, landed_posts, landed_posts_table
from pulsepost.schemas import COUNT_SERIES, MESSAGE
from pulsepost.session import run_folder, shared_root
from pulsepost.sources.csv import read_labelled_csv
from pulsepost.sources.folders import append_folder, read_folder, replace_folder
from pulsepost.sources.snapshots import read_snapshot, write_snapshot
from pulsepost.sources.tables import read_table

# Publish ---------------------------------------------------------------------


def updates(statuses: DataFrame) -> DataFrame:
    """New statuses only: edits and deletes are not published again."""
    return statuses.filter(F.col("event_type") == "update")


def flattened_updates(spark: SparkSession, folder: str) -> DataFrame:
    """flatten_statuses over the update events, repeats kept."""
    flat = flatten_statuses(updates(read_table(spark, folder, "status_feed")), keep=["event_seq"])
    return flat.drop("parsed")


def encoded_updates(spark: SparkSession, folder: str) -> DataFrame:
    """event_seq and the JSON message bytes of each update whose status parsed."""
    flat = flatten_statuses(updates(read_table(spark, folder, "status_feed")), keep=["event_seq"])
    return encode_posts(flat.filter("parsed"), keep=["event_seq"])


def topic_records(messages: DataFrame, topic: str) -> DataFrame:
    """Messages as unkeyed records of one topic partition; the unique event_seq serves as the offset."""
    return messages.select(
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("event_seq").alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"),
        "value",
    )


def publish_statuses(statuses: DataFrame, topic_path: str, quarantine_path: str, topic: str = "toot_stream") -> None:
    """Flatten and encode update events; append one unkeyed record each to the topic.

    Updates whose status is not one JSON object go to the quarantine with
    their event_seq and raw text instead. ``topic_path`` is a Parquet folder
    standing in for the topic; use :func:`pulsepost.sources.topic.write_topic`
    for Kafka.
    """
    flat = flatten_statuses(updates(statuses), keep=["event_seq", "received_at", "status_json"]).persist()
    try:
        good = flat.filter("parsed")
        published = encode_posts(good, keep=["event_seq", "received_at"])
        append_folder(topic_records(published, topic), topic_path)
        replace_folder(flat.filter(~F.col("parsed")).select("event_seq", "status_json"), quarantine_path)
    finally:
        flat.unpersist()


def published_messages(records: DataFrame) -> DataFrame:
    """The messages of published records, decoded, by the event they came from."""
    decoded = decode_posts(records, MESSAGE, carry=["value"])
    return decoded.select(F.col("offset").alias("event_seq"), *MESSAGE.names, "value")


def publish_statuses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the publish job over a folder's statuses and return the published records."""
    root = run_folder(spark, "publish")
    publish_statuses(read_table(spark, folder, "status_feed"), f"{root}/topic", f"{root}/quarantine")
    return published_messages(read_folder(spark, f"{root}/topic"))


# Current statuses ------------------------------------------------------------


def apply_status_events(events: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Bring the stored table of statuses up to date with a part of the feed and return it.

    The parts may overlap or come in any order. Versions that are no JSON object with
    an id are added to the quarantine with their event_seq and change nothing.
    """
    spark = events.sparkSession
    shared_root(spark)
    versions = statuses.status_versions(events)
    changed = statuses.changes(versions, events).checkpoint()
    append_folder(versions.where("NOT readable").select("event_seq", "status_json"), quarantine_path)
    stored = read_snapshot(spark, table_path, statuses.STATE)
    write_snapshot(changed if stored is None else statuses.updated(stored, changed), table_path)
    return statuses.current(read_snapshot(spark, table_path, statuses.STATE))


def current_statuses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build the table of statuses from the first half of a folder's feed, then apply the other half to it."""
    root = run_folder(spark, "statuses")
    feed = read_table(spark, folder, "status_feed")
    middle = feed.agg(F.percentile_approx("event_seq", 0.5)).first()[0]
    before = F.col("event_seq") <= F.lit(middle)
    apply_status_events(feed.where(before), f"{root}/statuses", f"{root}/quarantine")
    return apply_status_events(feed.where(~before), f"{root}/statuses", f"{root}/quarantine")


# Land ------------------------------------------------------------------------


def land_posts(posts: DataFrame, path: str) -> None:
    """Write decoded posts partitioned by event date, replacing earlier output.

    Rows without a date go to Spark's default partition and read back as NULL.
    """
    # Each date goes to as many tasks as its size asks for, so files stay few and large.
    replace_folder(posts.hint("rebalance", "event_date"), path, partition_by=["event_date"])


def land_decoded_posts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the land job and return the landed rows."""
    path = f"{run_folder(spark, 'landed')}/posts"
    land_posts(landed_posts(spark, folder), path)
    return read_folder(spark, path).select(
        "partition", "offset", "username", "content", "lang", "created_at", "event_time", "event_date"
    )


def landed_daily_reports(spark: SparkSession, folder: str, first_date: str | None = None, last_date: str | None = None) -> DataFrame:
    """Land a folder's posts by date, then report on the dates from ``first_date`` to ``last_date``, both included.

    Only those dates are read; without bounds all are. Posts without a date never count.
    """
    path = f"{run_folder(spark, 'landed')}/posts"
    land_posts(landed_posts(spark, folder), path)
    return reports.range_reports(landed_posts_table(spark, path, first_date=first_date, last_date=last_date))


def quarantine_messages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Set undecodable topic records aside in a table of their own and return it."""
    path = f"{run_folder(spark, 'quarantine')}/messages"
    replace_folder(bad_messages(spark, folder), path)
    return read_folder(spark, path)


# Reports ---------------------------------------------------------------------


def batch_reports(counts: DataFrame, lengths: DataFrame, output_root: str, more_than: int = 3, k: int = 10) -> dict[str, DataFrame]:
    """Build every report from one snapshot of both series and replace its table.

    The series are deduplicated on read (a replayed micro-batch appends the
    same rows again) and checkpointed once into the shared folder, so all
    figures come from the same rows even while the series keep growing, and
    an executor lost mid-job does not send the reports back to the source.
    Returns the report DataFrames, computed from that snapshot.
    """
    shared_root(counts.sparkSession)
    counts = reports.dedupe_series(counts, "lang").checkpoint()
    lengths = reports.dedupe_series(lengths, "username").checkpoint()
    out = {
        "batch_daily_stats": reports.daily_by_language(counts),
        "batch_user_activity": reports.active_users(lengths, more_than),
        "daily_totals": reports.daily_totals(counts),
        "length_stats": reports.length_stats(lengths),
        "days_covered": reports.days_covered(counts),
        "top_lengths": reports.top_lengths(lengths, k),
    }
    for name, report in out.items():
        replace_folder(report, f"{output_root}/{name}")
    return out


def repair_series(counts_path: str, lengths_path: str, counts: DataFrame, lengths: DataFrame) -> DataFrame:
    """Replace both stored series by the true ones and return what the count series lacked.

    The stored series, tables of snapshots, lack posts that came too late for the stream
    and windows that it never closed. ``counts`` and ``lengths`` are the series over all
    records. Each becomes the next version of its table in one step, so readers never
    see half a repair, and the version before it stays.
    """
    spark = counts.sparkSession
    shared_root(spark)
    counts = counts.checkpoint()
    stored = read_snapshot(spark, counts_path, COUNT_SERIES)
    missing = reports.missing_counts(counts.limit(0) if stored is None else stored, counts).checkpoint()
    write_snapshot(counts, counts_path)
    write_snapshot(lengths, lengths_path)
    return missing


# Sentiment -------------------------------------------------------------------


def train_job(
    spark: SparkSession,
    csv_path: str,
    model_path: str,
    fraction: float = 0.0625,
    cap: int | None = 100_000,
    seed: int = 42,
) -> DataFrame:
    """Read the CSV corpus, clean, sample, split, fit, evaluate on the test side and save the model.

    Returns one row: n_raw, n_clean, n_sample, n_train, n_test, accuracy, f1.
    """
    raw = read_labelled_csv(spark, csv_path).persist()
    try:
        clean = prepare(raw)
        sample = corpus.capped_sample(clean, fraction, cap, seed).persist()
        train, test = corpus.train_test(sample, seed=seed)
        model = sentiment.train(train)
        sentiment.save_model(model, model_path)
        metrics = sentiment.evaluate(sentiment.score(model, test, "text_clean", clean=False)).first()
        counts = {
            "n_raw": raw.count(),
            "n_clean": clean.count(),
            "n_sample": sample.count(),
            "n_train": train.count(),
            "n_test": test.count(),
        }
        sample.unpersist()
    finally:
        raw.unpersist()
    row = (*counts.values(), metrics.accuracy, metrics.f1)
    return spark.createDataFrame(
        [row], "n_raw bigint, n_clean bigint, n_sample bigint, n_train bigint, n_test bigint, accuracy double, f1 double"
    )


def select_model(sided: DataFrame, model_path: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """Choose a classifier on side 'train' of ``sided``, fit it on that whole side and save it.

    ``sided`` has ids, text_clean, label and side. Returns one row for each candidate:
    candidate, cv_accuracy, cv_f1, chosen, test_accuracy and test_f1. Side 'test' is
    scored once, with the chosen model; the others have NULL there.
    """
    train, test = (sided.where(F.col("side") == side) for side in ("train", "test"))
    models = selection.candidates()
    scores = selection.cross_validated(train, models, folds, seed)
    chosen = selection.best(scores)
    sentiment.save_model(sentiment.train(train, classifier=models[chosen]), model_path)
    tested = sentiment.evaluate(sentiment.score(sentiment.load_model(model_path), test, "text_clean", clean=False)).first()
    rows = [(name, s["accuracy"], s["f1"], name == chosen, *((tested.accuracy, tested.f1) if name == chosen else (None, None))) for name, s in scores.items()]
    return sided.sparkSession.createDataFrame(rows, "candidate string, cv_accuracy double, cv_f1 double, chosen boolean, test_accuracy double, test_f1 double")


def model_selection_query(spark: SparkSession, folder: str) -> DataFrame:
    """Choose, fit and save the classifier for a folder's labelled corpus."""
    return select_model(split_rows(spark, folder), f"{run_folder(spark, 'selection')}/model")


def predict_job(spark: SparkSession, model_path: str, probes: DataFrame, table_path: str) -> DataFrame:
    """Load the saved model, clean and score the probe texts, replace the predictions table.

    NULL text is not scored and gets a NULL label (named negative).
    """
    model = sentiment.load_model(model_path)
    scored = sentiment.score(model, probes, "text", clean=True)
    table = scored.select(
        "probe_id",
        F.col("text").alias("tweet_text"),
        F.col("prediction").alias("sentiment_label"),
        sentiment_name("prediction").alias("sentiment"),
    )
    replace_folder(table, table_path)
    return read_folder(spark, table_path)


def sentiment_predict_query(spark: SparkSession, folder: str) -> DataFrame:
    """Save the full-corpus model, then run the predict job over the probe texts."""
    root = run_folder(spark, "predict")
    sentiment.save_model(trained_model(spark, folder), f"{root}/model")
    return predict_job(spark, f"{root}/model", read_table(spark, folder, "probe_texts"), f"{root}/sentiment_predictions")


def model_roundtrip_query(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted model over an earlier save, load it, and score the probes with both."""
    root = run_folder(spark, "roundtrip")
    model = trained_model(spark, folder, cap=None)
    path = f"{root}/model"
    sentiment.save_model(model, path)
    sentiment.save_model(model, path)
    loaded = sentiment.load_model(path)
    probes = read_table(spark, folder, "probe_texts").filter(F.col("text").isNotNull())
    before = sentiment.score(model, probes, "text").select(
        "probe_id", F.col("prediction").alias("prediction_before"), F.col("probability").alias("probability_before")
    )
    after = sentiment.score(loaded, probes, "text").select(
        "probe_id", F.col("prediction").alias("prediction_after"), F.col("probability").alias("probability_after")
    )
    return before.join(after, "probe_id")


def stage_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each stage of the report and training jobs."""
    every = F.lit(True)
    sided = corpus.split_sides(corpus.capped_sample(clean_rows(spark, folder)))
    return reports.stage_counts(
        [
            (english_window_counts(spark, folder), {"counts": every}),
            (english_window_avg_length(spark, folder), {"lengths": every}),
            (active_users(spark, folder), {"active_users": every}),
            (cleaned_text(spark, folder), {"corpus_raw": every, "corpus_clean": F.col("text_clean") != ""}),
            (sided, {"sample": every, "train": F.col("side") == "train", "test": F.col("side") == "test"}),
        ]
    )
