"""Preparing the labelled corpus: labels, cleaning, repeatable sampling and splitting.

Sampling and splitting hash a key column instead of drawing random numbers,
so the same seed and rows give the same result whatever the partitioning,
and rows with the same key (a repeated post id) always land together: no
text can be both trained and tested on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsepost.functions.text import clean_text

_TWO_TO_32 = float(2**32)


def with_label(df: DataFrame, col: str = "target", negative: int = 0, out: str = "label") -> DataFrame:
    """Binary label: ``negative`` gives 0 and anything else, NULL included, gives 1."""
    return df.withColumn(out, F.when(F.col(col) == negative, F.lit(0)).otherwise(F.lit(1)))


def label_distribution(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label, repeats counted each time."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count")).orderBy(label)


def with_clean_text(df: DataFrame, col: str = "text", out: str = "text_clean") -> DataFrame:
    return df.withColumn(out, clean_text(col))


def drop_empty(df: DataFrame, col: str = "text_clean") -> DataFrame:
    """Drop NULL and empty cleaned text; whitespace-only text stays."""
    return df.filter(F.col(col) != "")


def hash32(key, seed: int, salt: str) -> Column:
    """A repeatable integer in [0, 2**32) from the first 32 bits of md5('seed:salt:key')."""
    k = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("null"))
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), k))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash(key, seed: int, salt: str) -> Column:
    """:func:`hash32` scaled to [0, 1)."""
    return hash32(key, seed, salt).cast("double") / F.lit(_TWO_TO_32)


def _cut(counts: list[tuple[int, int]], need: int) -> tuple[int, int]:
    """The value at which a running total of (value, count) pairs reaches ``need``, and the total before it."""
    before = 0
    for value, n in sorted(counts):
        if before + n >= need:
            return value, before
        before += n
    raise ValueError("fewer rows than needed")


def capped_sample(
    df: DataFrame,
    fraction: float = 0.0625,
    cap: int | None = 100_000,
    seed: int = 42,
    key: str | None = "ids",
) -> DataFrame:
    """Keep each key with probability ``fraction``, then at most ``cap`` rows.

    When more than ``cap`` rows are kept, the rows with the smallest hash
    survive. The cut is found exactly without sorting the sample: a count
    per high 16 bits of the hash (at most 65,536 rows) picks the bucket
    holding the cap-th row, a count per hash value inside that bucket (again
    at most 65,536 rows) picks the value, and a filter keeps every row below
    it. Only rows sharing that one hash value (normally one repeated post id)
    are ordered to fill the last places. With ``key=None`` Spark's seeded
    Bernoulli ``sample`` is used instead, and its result depends on the
    partitioning.
    """
    if key is None:
        kept = df.sample(False, fraction, seed)
        return kept.limit(cap) if cap is not None else kept
    kept = df.withColumn("_h", hash32(key, seed, "sample")).filter(F.col("_h") < F.lit(math.ceil(fraction * _TWO_TO_32)))
    if cap is None or kept.count() <= cap:
        return kept.drop("_h")
    buckets = kept.groupBy((F.col("_h") / 65536).cast("bigint").alias("b")).count().collect()
    bucket, before = _cut([(r.b, r["count"]) for r in buckets], cap)
    in_bucket = kept.filter((F.col("_h") / 65536).cast("bigint") == bucket)
    values = in_bucket.groupBy("_h").count().collect()
    value, before_value = _cut([(r._h, r["count"]) for r in values], cap - before)
    below = kept.filter(F.col("_h") < value)
    order = [key] + [c for c in df.columns if c != key]
    ties = kept.filter(F.col("_h") == value).orderBy(*order).limit(cap - before - before_value)
    return below.unionByName(ties).drop("_h")


def split_sides(
    df: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = 42,
    key: str | None = "ids",
    names: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Label every row 'train' or 'test' by a hash of its key (not stratified).

    With ``key=None`` a seeded ``rand`` draw decides, as ``randomSplit``
    does; the sides then depend on the partitioning.
    """
    share = weights[0] / (weights[0] + weights[1])
    u = F.rand(seed) if key is None else unit_hash(key, seed, "split")
    return df.withColumn("side", F.when(u < share, F.lit(names[0])).otherwise(F.lit(names[1])))


def train_test(
    df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str | None = "ids"
) -> tuple[DataFrame, DataFrame]:
    """The two sides of :func:`split_sides` as separate DataFrames."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    sided = split_sides(df, weights, seed, key)
    return (
        sided.filter(F.col("side") == "train").drop("side"),
        sided.filter(F.col("side") == "test").drop("side"),
    )
