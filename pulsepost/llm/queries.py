"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsepost.llm import filter_audit, language_model, licenses, near_copies, personal_data, quality, repeats, source_mix, template_leaks, token_alignment, vector_search
from pulsepost.sources.tables import read_table

#: The least score of a document of good quality.
GOOD = 0.7


def fold(folds: int):
    """The fold of a document, from 0, which depends on its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of three folds of four."""
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    statistics = quality.measured(read_table(spark, folder, "documents"))
    model = quality.fitted(statistics, read_table(spark, folder, "labels").where(~held_out))
    return quality.scored(statistics, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken for a mix of 1.5 times the corpus, its sources weighing 5, 2, 1 in turn."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return source_mix.source_mix(documents).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that give away benchmark items, as they stand or with other numbers, names or units."""
    return template_leaks.template_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document, with counts by kind and a digest of the spans found by rule."""
    found = personal_data.personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "spans")
    ruled = F.filter("spans", lambda s: s.kind.isin(*personal_data.RULED))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = (F.size(F.filter(F.col("spans.kind"), lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.RULED)
    return found.select("doc_id", *counts, F.sha2(joined(ruled), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every fiftieth vector, in steps of 1/256."""
    finite = F.expr("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = float('inf'))")
    vectors = read_table(spark, folder, "embeddings").where(finite).select("vec_id", F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("point"))
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document, by family."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of those that stay."""
    kept = repeats.without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by a word-pair model and by single words, learned from four folds of five."""
    held_out = F.coalesce(fold(5) == 1, F.lit(False))
    scores = language_model.katz_scores(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, in every order they can run in."""
    return filter_audit.filter_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary align in every document.

    ``tokenizers`` is the folder of both vocabularies, by default that of TOKENIZER_DIR.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    first = partial(token_alignment.byte_level, os.path.join(tokenizers, "byte_bpe_50k.json"))
    second = partial(token_alignment.sentence_pieces, os.path.join(tokenizers, "piece_bpe_32k.model"))
    return token_alignment.token_alignment(read_table(spark, folder, "documents"), first, second)
