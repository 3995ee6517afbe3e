"""Daily hashtag trends, and hashtags that go together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsepost.functions.time import utc_date
from pulsepost.operators.ranking import with_place


def _names(hashtags: str) -> Column:
    """The distinct hashtags of a post in lower case, without NULL and empty ones."""
    return F.array_distinct(F.transform(F.filter(hashtags, lambda h: h != ""), F.lower))


def daily_hashtags(posts: DataFrame) -> DataFrame:
    """Posts and users of each hashtag on each UTC day: date, hashtag, n_posts, n_users.

    ``posts`` has one row a post with event_time, username and hashtags. Case doesn't
    matter, a hashtag counts once a post, and NULL and empty ones are ignored. Users are
    counted through one row for each day, hashtag and user, so no task ever holds all
    users of a popular hashtag.
    """
    uses = posts.where("event_time IS NOT NULL").select(utc_date("event_time").alias("date"), F.coalesce("username", F.lit("unknown")).alias("username"), F.explode(_names("hashtags")).alias("hashtag"))
    by_user = uses.groupBy("date", "hashtag", "username").agg(F.count(F.lit(1)).alias("n"))
    return by_user.groupBy("date", "hashtag").agg(F.sum("n").alias("n_posts"), F.count(F.lit(1)).alias("n_users"))


def hashtag_trends(posts: DataFrame) -> DataFrame:
    """:func:`daily_hashtags` with each hashtag's ``day_rank`` and its ``change`` from the calendar day before.

    Ranks run from 1 for the most posts, without gaps; ties go by hashtag. A day on
    which a hashtag has no posts counts as 0, also if no post at all fell on that day.
    """
    days = Window.partitionBy("hashtag").orderBy("date")
    day_before = F.lag("date").over(days) == F.date_sub("date", 1)
    change = F.col("n_posts") - F.when(day_before, F.lag("n_posts").over(days)).otherwise(0)
    ranked = with_place(daily_hashtags(posts).withColumn("change", change), "date", [F.desc("n_posts"), F.asc("hashtag")], "day_rank")
    return ranked.select("date", "hashtag", "n_posts", "n_users", F.col("day_rank").cast("int").alias("day_rank"), "change")


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """In how many posts two hashtags meet: a, b and n, with a before b in binary order.

    Rows with a equal to b count the posts of a single hashtag. ``opens`` counts those
    posts in which that hashtag comes first, so its sum is the number of posts with any.
    """
    tags = posts.select(F.array_sort(_names("hashtags")).alias("tags"))
    each = tags.select("tags", F.posexplode("tags").alias("at", "a"))
    pairs = each.select("a", F.explode(F.slice("tags", F.col("at") + 1, F.size("tags"))).alias("b"), (F.col("at") == 0).alias("first"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("first") & (F.col("a") == F.col("b"))).alias("opens"))


def related_hashtags(pairs: DataFrame) -> DataFrame:
    """For each hashtag the others used in the same posts, from stored :func:`hashtag_pairs`.

    Returns ``hashtag``, ``related``, ``n_both``, ``share`` (of the posts with hashtag) and
    ``lift``: how many times more often they meet than they would by chance. Every pair
    is listed both ways round.
    """
    posts = pairs.agg(F.sum("opens")).scalar()
    single = pairs.where("a = b").select("a", "n")
    both = pairs.where("a != b").select("a", "b", F.col("n").alias("n_both"))
    both = both.join(single.withColumnRenamed("n", "n_a"), "a").join(single.withColumnsRenamed({"a": "b", "n": "n_b"}), "b")
    ways = F.array(*(F.struct(F.col(x).alias("hashtag"), F.col(y).alias("related"), F.col(f"n_{x}").alias("n")) for x, y in ("ab", "ba")))
    lift = F.col("n_both") * posts / (F.col("n_a") * F.col("n_b"))
    found = both.select("n_both", lift.cast("double").alias("lift"), F.inline(ways))
    return found.select("hashtag", "related", "n_both", (F.col("n_both") / F.col("n")).alias("share"), "lift")
