"""Show how document filters interact: what each one removes in every order they can run in.

A filter that seems to remove much may only repeat the work of another one. The
audit takes all texts through :mod:`pulsepost.llm.byte_scan` once, notes which
filters each document fails, and adds up documents by source and failed filters.
Everything it says about an order of filters follows from those few totals.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsepost.llm.byte_scan import COUNTS, scanned
from pulsepost.llm.tables import stored

#: What makes a document fail each filter, in terms of the COUNTS of its text.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "n_symbols > 0",
    "E": "repeated",
}
TOTALS = ("documents", "good", "toxic")


def failures(documents: DataFrame, filters: dict[str, str]) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``failed``, one bit for each filter, of every document.

    ``repeated`` is true if a smaller ``doc_id`` has the same text. Null texts
    count as empty, a null source as the empty string, and a null ``doc_id`` as
    the largest.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")
    )
    counted = "doc_id long, part string, digest binary, " + ", ".join(f"{c} long" for c in COUNTS)
    measured = stored(rows.mapInArrow(scanned, counted), "text_counts")
    order = F.coalesce("doc_id", F.lit(2**63 - 1))
    # One row for each distinct text, so the join finds one row for each document at most.
    first = measured.groupBy("digest").agg(F.min(order).alias("least")).withColumnRenamed("digest", "of")
    found = measured.join(first, (F.col("digest") == F.col("of")) & (order == F.col("least")), "left").withColumn("repeated", F.col("of").isNull())
    bits = (F.when(F.expr(failed), 1 << k).otherwise(0) for k, failed in enumerate(filters.values()))
    return found.select("doc_id", "part", sum(bits, F.lit(0)).alias("failed"))


def steps(names: list[str]) -> Column:
    """All orders of the filters as an array: order, step, bit of the step's filter, bits of those before it."""
    rows = []
    for order in permutations(range(len(names))):
        earlier = 0
        for step, k in enumerate(order, 1):
            rows.append({"filter_order": "".join(names[i] for i in order), "step": step, "own": 1 << k, "earlier": earlier})
            earlier |= 1 << k
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<filter_order: string, step: int, own: int, earlier: int>>")


def filter_audit(documents: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS) -> DataFrame:
    """What each filter does at each step of every order of ``filters``, by source.

    ``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. ``filters`` maps one-letter names to SQL conditions
    over the COUNTS and ``repeated``; seven filters already give 35,280 rows a source.

    Returns ``part`` (the source), ``filter_order``, ``step`` and counts of
    documents: ``kept`` after the step, ``removed`` in it, ``redundant`` (the filter
    rejects them, but an earlier one did before), ``unique_fails`` (no other filter
    rejects them), ``good_lost`` and ``toxic_lost`` (removed here, with that label
    1), and ``shapley``, what the filter removes summed over all orders.

    Nulls are described at :func:`failures`. Repeated labels count as one that is 1
    if any of them is. Repeated rows of a document are counted each; none makes the
    other ``repeated``. An empty table gives no rows, and other columns are ignored.
    """
    names = list(filters)
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = failures(documents, filters).join(marks, "doc_id", "left")
    totals = labelled.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # A source has one total for each set of failed filters: 32 of them with five filters.
    parts = totals.groupBy("part").agg(F.collect_list(F.struct("failed", *TOTALS)).alias("totals"))
    each = parts.select("part", "totals", F.inline(steps(names)))

    def summed(condition, value=lambda t: t.documents) -> Column:
        return F.aggregate(F.filter("totals", condition), F.lit(0).cast("long"), lambda so_far, t: so_far + value(t))

    own, earlier = F.col("own"), F.col("earlier")
    fails = lambda t: t.failed.bitwiseAND(own) != 0
    gone = lambda t: t.failed.bitwiseAND(earlier) != 0
    removed = lambda t: fails(t) & ~gone(t)
    # A document that fails n filters is removed by each of them in one order of n.
    in_orders = lambda t: t.documents * (F.lit(factorial(len(names))) / F.bit_count(t.failed)).cast("long")
    return each.select(
        "part", "filter_order", "step",
        summed(lambda t: ~fails(t) & ~gone(t)).alias("kept"),
        summed(removed).alias("removed"),
        summed(lambda t: fails(t) & gone(t)).alias("redundant"),
        summed(lambda t: t.failed == own).alias("unique_fails"),
        summed(removed, lambda t: t.good).alias("good_lost"),
        summed(removed, lambda t: t.toxic).alias("toxic_lost"),
        summed(fails, in_orders).alias("shapley"),
    )
