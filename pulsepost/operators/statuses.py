"""The timeline's statuses as they stand now, kept up to date from a feed of events.

The feed brings statuses (``update``), edited versions of them (``status.update``)
and deletions (``delete``, with the id as the whole text). Events may be delivered
twice or out of order. What is kept of each status depends on a maximum alone, so
the feed can be applied in any parts, in any order, and again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.operators.ingest import flatten_statuses
from pulsepost.schemas import MESSAGE

VERSION = ("event_seq", "edited", *MESSAGE.names)
#: One row for each status seen: its version, or that it is deleted. Deletions are
#: remembered, without any content, because a version may still arrive after them.
STATE = "status_id string, deleted boolean, event_seq bigint, edited boolean, username string, content string, lang string, created_at string, hashtags array<string>"


def status_versions(events: DataFrame) -> DataFrame:
    """Each new or edited status of the feed, with ``readable`` false where there is no JSON object with an id."""
    brought = events.where(F.col("event_type").isin("update", "status.update"))
    brought = brought.withColumn("edited", F.col("event_type") == "status.update")
    flat = flatten_statuses(brought, keep=["event_seq", "edited", "status_json"], id_col="status_id")
    return flat.withColumn("readable", F.col("parsed") & F.col("status_id").isNotNull()).drop("parsed")


def latest(rows: DataFrame) -> DataFrame:
    """One row of STATE for each status: deleted if any row says so, else its newest edit or, without one, its newest version."""
    version = F.struct(*VERSION)
    found = rows.groupBy("status_id").agg(F.max("deleted").alias("deleted"), F.max_by(version, F.when(~F.col("deleted"), F.struct("edited", "event_seq"))).alias("kept"))
    return found.select("status_id", "deleted", *(F.when(~F.col("deleted"), F.col("kept")[c]).alias(c) for c in VERSION))


def changes(versions: DataFrame, events: DataFrame) -> DataFrame:
    """What the events change, as rows of STATE: one for each status that they bring or delete."""
    brought = versions.where("readable").select("status_id", F.lit(False).alias("deleted"), *VERSION)
    gone = events.where("event_type = 'delete'").select(F.col("status_json").alias("status_id"), F.lit(True).alias("deleted"))
    return latest(brought.unionByName(gone.where("status_id IS NOT NULL"), allowMissingColumns=True))


def updated(state: DataFrame, changed: DataFrame) -> DataFrame:
    """``state`` after ``changed``, both rows of STATE.

    Only statuses that change are merged. The others are passed on, and if few
    change, Spark broadcasts their ids and doesn't shuffle the rest of the table.
    """
    ids = changed.select("status_id")
    return state.join(ids, "status_id", "left_anti").unionByName(latest(state.join(ids, "status_id", "left_semi").unionByName(changed)))


def current(state: DataFrame) -> DataFrame:
    """The statuses that exist."""
    return state.where("NOT deleted").select("status_id", *VERSION)
