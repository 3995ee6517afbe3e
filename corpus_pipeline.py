"""Turn raw documents into a training mix, stage by stage.

Each stage takes the documents that the stage before it left, as Parquet, and
the data folder, which also holds the tables ``labels`` and ``benchmark``:

1. documents of poor quality go;
2. of each group of near copies one document stays;
3. documents that give away benchmark items go;
4. personal data in the texts is masked;
5. sources are mixed by weight, which leaves out or repeats documents.

Every stage takes empty tables and repeated rows. Columns other than ``doc_id``,
``text``, ``source`` and ``n_chars`` may have any name and go through unchanged,
but for those that the last stage names itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsepost.llm.near_copies import without_near_copies
from pulsepost.llm.personal_data import personal_data
from pulsepost.llm.quality import good_documents
from pulsepost.llm.source_mix import source_mix
from pulsepost.llm.tables import columns, stored
from pulsepost.llm.template_leaks import template_leaks
from pulsepost.sources.tables import read_table

#: The least score of a document that stays.
GOOD = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below GOOD; texts without words are scored like any other."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"), GOOD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; texts without words are never copies."""
    return without_near_copies(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item, even with other numbers, names or units.

    Documents without text or id stay, and of repeated rows all stay or go. Nothing
    goes where the benchmark is empty.
    """
    leaks = stored(template_leaks(docs.select("doc_id", "text"), read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(columns(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the names of its kinds; ``n_chars``, if there is one, follows.

    Null texts stay null and keep their ``n_chars``; rows are masked one by one.
    """
    # Other columns get plain names on the way, so that none clashes with those of the spans.
    plain = [c if c == "text" else f"column{k}" for k, c in enumerate(docs.columns)]
    found = personal_data(docs.toDF(*plain), mask=True)
    same = dict(zip(docs.columns, map(F.col, plain)))
    if "n_chars" in same:
        same["n_chars"] = F.coalesce(F.length("text"), same["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return found.select(*(same[c].alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix asks, a row for each ``copy``, counted from 1.

    The sizes and targets behind it are columns too: ``size``, ``source_size``,
    ``target``, ``copies`` and ``taken``. Columns of ``docs`` with one of these names
    are replaced. A null source is a source of its own.
    """
    mixed = source_mix(docs.drop("copy")).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
