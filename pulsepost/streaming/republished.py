"""Messages that were published twice, found by joining the topic's stream with itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def republished_messages(records: DataFrame, within: str = "1 hour", delay: str = "10 minutes") -> DataFrame:
    """Pairs of records with equal payloads whose broker times are at most ``within`` apart.

    Returns partition, offset and timestamp of the record that came first, and the same
    of the second one as again_partition, again_offset and again_timestamp. Records with
    NULL or empty payloads pair with nothing. Payloads are compared by SHA-256, so the
    state holds digests instead of messages, and only those of records that can still
    pair: ``delay`` is how far behind the newest one a record may arrive.

    Records that are delivered again give their pairs again; keep one of each when
    reading, as with every stored stream.
    """
    keyed = records.where(F.octet_length("value") > 0).select("partition", "offset", "timestamp", F.unhex(F.sha2("value", 256)).alias("payload"))
    first = keyed.withWatermark("timestamp", delay)
    again = keyed.select(*(F.col(c).alias(f"again_{c}") for c in keyed.columns)).withWatermark("again_timestamp", delay)
    place = lambda prefix: F.struct(*(F.col(f"{prefix}{c}") for c in ("timestamp", "partition", "offset")))
    near = (F.col("again_timestamp") >= F.col("timestamp")) & (F.col("again_timestamp") <= F.col("timestamp") + F.expr(f"INTERVAL {within}"))
    pairs = first.join(again, (F.col("payload") == F.col("again_payload")) & near & (place("") < place("again_")))
    return pairs.select("partition", "offset", "timestamp", "again_partition", "again_offset", "again_timestamp")
