"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. The target over the source's size is
how many copies its documents get on average. The whole copies are certain. The
rest are the odds of one more copy, times each document's own preference: longer
documents are preferred unless told otherwise. Documents are ranked by random odds
over these inclusion odds, and taken in that order until the source's remaining
words are filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsepost.llm.tables import stored

#: Steps of the ranking in which words are totalled before single documents are looked at.
STEPS = 4096
ADDED = ("size", "source_size", "target", "copies", "taken")


def word_count(text: Column) -> Column:
    """Number of words, that is of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The target of each source in ``sizes`` (``source``, ``source_size``).

    Sources in code point order, null last, take ``weights`` in turn and divide
    ``share`` of all words by them. No target exceeds ``most`` times its source;
    what is above goes to the others by weight.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighted = sizes.select("*", F.element_at(cycle, (F.row_number().over(listed) - 1) % len(weights) + 1).alias("weight"))
    # Sources fill up in the order of what they can hold for their weight.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    full = F.col("source_size") * most <= F.col("level") * F.col("weight")
    return (
        weighted.withColumn("level", level)
        .withColumn("common", F.min(F.when(~full, F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything).level)
        .select("source", "source_size", F.when(full, F.col("source_size") * F.lit(float(most))).otherwise(F.col("common") * F.col("weight")).alias("target"))
    )


def source_mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, preference: str | None = None, seed: int = 11) -> DataFrame:
    """Say how often each document is taken so that each source meets its target.

    Returns the columns of ``documents`` with ``size`` (words), ``source_size``,
    ``target`` (of the source, in words), ``copies`` and ``taken`` (words taken,
    repeats counted); input columns of these names are replaced. ``preference``
    names a positive column by which the odds of a document are multiplied; where
    it is null or not positive they stay as they are. Without it, a document of n
    words has preference log2(n + 2).

    Null texts have size 0; a null source is a source of its own. Rows alike in
    id and text are taken or left together. The choice depends on ``seed`` and
    the rows alone, so reruns agree. An empty table gives an empty result.
    """
    own = F.col(preference).cast("double") if preference else None
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    base = documents.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"), F.col("source").cast("string").alias("source"), *([own.alias("tilt")] if preference else []), chance.alias("chance"))
    base = base.withColumn("tilt", F.when((F.col("tilt") > 0) & (F.col("tilt") < float("inf")), F.col("tilt")).otherwise(1.0) if preference else F.log2(F.col("size") + 2))

    sized = stored(base.select("source", "size", "tilt", "chance"), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "targets")

    def ranked(rows: DataFrame, of: DataFrame) -> DataFrame:
        """Adds the certain copies and the rank, from 0 to 1, of each row for one more."""
        of = of.withColumnRenamed("source", "of")
        expected = F.least(F.lit(float(most)), F.col("target") / F.col("source_size"))
        left = F.col("expected") - F.col("certain")
        odds = F.col("chance") / (1 - F.col("chance")) * (1 - left) / (left * F.col("tilt"))
        return (
            rows.join(of, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("expected", F.when(F.col("source_size") > 0, expected).otherwise(0.0))
            .withColumn("certain", F.floor("expected"))
            .withColumn("rank", F.when(left > 0, odds / (1 + odds)))
        )

    steps = (
        ranked(sized, targets)
        .groupBy("source", F.floor(F.col("rank") * STEPS).alias("step"))
        .agg(F.sum("size").alias("words"), F.sum(F.col("certain") * F.col("size")).alias("sure"), F.max("rank").alias("top"), F.first("target").alias("goal"))
    )
    order = Window.partitionBy("source").orderBy(F.col("step").asc_nulls_first())
    whole = Window.partitionBy("source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    ranks = F.when(F.col("step").isNotNull(), F.col("words"))
    # The step in which each source fills up, with the words still open there.
    last = stored(
        steps.select(
            "source", "step", "words",
            (F.col("goal") - F.sum("sure").over(whole) - F.coalesce(F.sum(ranks).over(earlier), F.lit(0))).alias("open"),
            F.max(F.when(F.col("step").isNotNull(), F.col("top"))).over(earlier).alias("below"),
            F.max("top").over(whole).alias("highest"),
            F.max("step").over(whole).alias("end"),
        ).where("step IS NOT NULL AND open >= 0 AND (words > open OR step = end)"),
        "steps",
    ).groupBy("source").agg(F.min(F.struct("step", "open", "below")).alias("at"))
    edge = last.select("source", "at.*").withColumnsRenamed({"source": "edge_of", "step": "edge"})
    within = ranked(sized, targets).join(edge, F.col("source").eqNullSafe(F.col("edge_of")) & (F.floor(F.col("rank") * STEPS) == F.col("edge")))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    cuts = stored(
        within.select("source", "rank", "below", (so_far - F.col("size") / 2 <= F.col("open")).alias("fits"))
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("rank"))), F.max("below"), F.lit(-1.0)).alias("cut")),
        "cuts",
    )
    plan = stored(targets.join(cuts.withColumnRenamed("source", "cut_of"), F.col("source").eqNullSafe(F.col("cut_of")), "left").drop("cut_of"), "plan")
    kept = [c for c in documents.columns if c.lower() not in ADDED]
    return (
        ranked(base, plan)
        .withColumn("copies", (F.col("certain") + F.coalesce(F.col("rank") <= F.col("cut"), F.lit(False)).cast("long")).cast("long"))
        .select(*(F.col("row")[c].alias(c) for c in kept), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
