"""Each stage of the corpus pipeline on small made-up tables, with odd rows and columns named like its own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpora import text

QUESTION = "which of the seven rivers that cross the old plain reaches the sea first after heavy rain in spring"
NAMES = ["doc_id", "text", "source", "spans", "copies", "Copy", "score", "lead.er"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up labels and one benchmark question. Good texts have ordinary sentences, poor ones repeat a mark."""
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(k, k % 2, 0) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(spark, texts):
    return spark.createDataFrame([(k, t, f"s{k % 2}" if k else None, k, "x", "y", 0.5, "z") for k, t in texts], ", ".join(f"`{n}` {t}" for n, t in zip(NAMES, "long string string long string string double string".split())))


def same_columns(found, docs):
    assert found.columns == docs.columns
    return sorted((r for r in found.collect()), key=repr)


def test_quality_keeps_good_documents(spark, folder):
    good = lambda k: ". ".join(text(100 * k + i, 12).capitalize() for i in range(8)) + "."
    docs = rows(spark, [(k, good(k) if k % 2 else "$$ # " * random.Random(k).randint(20, 60)) for k in range(100)])
    assert {r.doc_id for r in same_columns(corpus_pipeline.keep_good(spark, docs, folder), docs)} == set(range(1, 100, 2))


def test_one_near_copy_stays(spark, folder):
    docs = rows(spark, [(1, text(1)), (2, text(1).upper()), (3, text(2)), (4, None), (5, "")])
    assert [r.doc_id for r in same_columns(corpus_pipeline.drop_near_copies(spark, docs, folder), docs)] == [1, 3, 4, 5]


def test_leaks_go(spark, folder):
    docs = rows(spark, [(1, f"{text(1)} {QUESTION}"), (2, text(2)), (2, text(2)), (3, None), (4, "")])
    assert [r.doc_id for r in same_columns(corpus_pipeline.drop_leaks(spark, docs, folder), docs)] == [2, 2, 3, 4]


def test_personal_data_is_masked(spark, folder):
    # A made-up address.
    docs = rows(spark, [(1, "write to a.b@mail.example now"), (2, text(2)), (3, None)])
    masked = same_columns(corpus_pipeline.mask_personal_data(spark, docs, folder), docs)
    assert [r.text for r in masked] == ["write to [EMAIL] now", text(2), None] and [r.spans for r in masked] == [1, 2, 3]
    counted = docs.select(F.lit(29).alias("n_chars"), "doc_id", "text")
    assert [r.n_chars for r in same_columns(corpus_pipeline.mask_personal_data(spark, counted, folder), counted)] == [20, 29, len(text(2))]


def test_the_mix_repeats_documents(spark, folder):
    docs = rows(spark, [(k, text(k)) for k in range(40)])
    mixed = corpus_pipeline.mix(spark, docs, folder).collect()
    per = {}
    for r in mixed:
        per.setdefault(r.doc_id, []).append((r["copy"], r["copies"]))
    assert all(sorted(c) == [(k + 1, len(c)) for k in range(len(c))] for c in per.values())
    assert len(mixed) == pytest.approx(60, abs=3)


@pytest.mark.parametrize("stage", [stage for name, stage in corpus_pipeline.STAGES if name != "quality"])
def test_empty_tables(spark, folder, stage):
    assert stage(spark, rows(spark, [(1, "x")]).limit(0), folder).count() == 0
