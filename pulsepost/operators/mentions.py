"""Rank accounts by the attention they get from accounts that get much attention themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.session import shared_root

#: A mention as timelines write it: the name stands in a span after an @.
MENTION = r"(?s)@<span>(.*?)</span>"
#: Steps of the ranking that are planned together before its state is written.
STEPS = 4


def mention_links(posts: DataFrame) -> DataFrame:
    """Who mentions whom, once each: ``source``, ``target``. Posts have username and content."""
    named = posts.where("username IS NOT NULL").select(F.col("username").alias("source"), F.explode(F.regexp_extract_all("content", F.lit(MENTION), F.lit(1))).alias("target"))
    return named.where("target != ''").distinct()


def mention_rank(accounts: DataFrame, links: DataFrame, follow: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """The share of attention of every account: username, n_mentioners, score.

    ``accounts`` has one username a row, ``links`` distinct (source, target) among them.
    Attention moves along links, split evenly among those an account mentions. With
    chance 1 - ``follow``, and always from accounts that mention nobody, it jumps to any
    account. A score is the share that an account gets in the long run; scores add up to 1.

    Jumps reach all accounts alike. Up to a common factor, the scores therefore solve
    y(a) = 1 + follow * sum(y(b) / mentions of b, over b that mention a), where accounts
    that nobody mentions have 1. Each step puts the last y into the right-hand side.
    After a few steps all y are scaled so that both sides have equal sums, which takes
    out the part of the error that steps shrink least. This ends when what is still
    missing, of which the change in the last steps is a bound, is at most ``tolerance``
    of the sum. Only sums reach the driver, so joins are merges: a broadcast in every step
    would pass the accounts through it. A link of an account to itself is ignored.
    """
    shared_root(links.sparkSession)
    links = links.where("source != target")
    out = links.groupBy(F.col("source").alias("of")).agg((F.lit(follow) / F.count(F.lit(1))).alias("share"))
    links = links.join(out.hint("merge"), F.col("source") == F.col("of")).select("source", "target", "share").checkpoint()
    counted = links.groupBy(F.col("target").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    talkers = links.select(F.col("source").alias("talker")).distinct()
    # Accounts that someone mentions, with whether they mention anyone.
    mentioned = counted.join(talkers.hint("merge"), F.col("name") == F.col("talker"), "left").select("name", "n", F.col("talker").isNotNull().alias("talks")).checkpoint()

    def step(known: DataFrame) -> DataFrame:
        reached = links.join(known.hint("merge"), F.col("source") == F.col("name"), "left")
        return reached.groupBy(F.col("target").alias("name")).agg((1 + F.sum(F.col("share") * F.coalesce("y", F.lit(1.0)))).alias("y"))

    size = mentioned.agg(F.count(F.lit(1)).alias("all"), F.count_if("talks").alias("talking")).first()
    # What accounts that nobody mentions pass on stays the same.
    given = size.all + follow * (talkers.count() - size.talking)
    others, shrink = accounts.count() - size.all, follow**STEPS
    known = mentioned.select("name", F.lit(1.0).alias("y"))
    while True:
        last = known.withColumnsRenamed({"name": "of", "y": "was"})
        for _ in range(STEPS):
            known = step(known)
        known = known.checkpoint()
        both = known.join(last.hint("merge"), F.col("name") == F.col("of")).join(mentioned.hint("merge"), "name")
        sums = both.agg(F.sum("y").alias("all"), F.sum(F.when(F.col("talks"), F.col("y"))).alias("talking"), F.sum(F.abs(F.col("y") - F.col("was"))).alias("change")).first()
        total = sums.all or 0.0
        if (sums.change or 0.0) * shrink / (1 - shrink) <= tolerance * (total + others):
            break
        known = known.withColumn("y", F.col("y") * F.lit(given / (total - follow * (sums.talking or 0.0))))
    found = accounts.join(known.join(mentioned.hint("merge"), "name").hint("merge"), F.col("username") == F.col("name"), "left")
    return found.select("username", F.coalesce("n", F.lit(0)).alias("n_mentioners"), (F.coalesce("y", F.lit(1.0)) / (total + others)).alias("score"))
