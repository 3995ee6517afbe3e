"""The post topic: Kafka in production, landed record files as a stand-in.

Both deliver the seven columns of a topic record. A record can be delivered
more than once (a replayed fetch, or a file landed twice); copies share
(topic, partition, offset), so :func:`distinct_records` keeps one of each.
A message published twice gets a new offset and is kept twice, as the topic
holds it twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsepost.schemas import TOPIC_RECORD


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    fail_on_loss: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as a stream of records.

    ``fail_on_loss=False`` keeps the stream running when offsets expire, as the
    analytics job wants; pass True for the strict default.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", str(fail_on_loss).lower())
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_files(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    starting: str = "latest",
    position: str | None = None,
    schema: StructType = TOPIC_RECORD,
) -> DataFrame:
    """Stream landed topic records from a folder of Parquet files.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch. ``starting='latest'`` keeps only records of files modified
    after the first start, like a topic subscription from the latest offset.
    ``position`` names a folder that keeps the time of that start: give the
    same one at every restart, beside the query's checkpoint, so that files
    which arrive while the query is stopped are still read. Records come as they
    were delivered; remove copies with :func:`distinct_records` when reading the
    table that the stream writes. ``schema`` is for files of decoded posts, such as
    :data:`pulsepost.schemas.LANDED_POST`.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if starting not in ("earliest", "latest"):
        raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
    records = reader.load(path)
    if starting == "latest":
        since = F.timestamp_micros(F.lit(_first_start(spark, position)))
        records = records.filter(F.col("_metadata.file_modification_time") > since).select(
            *schema.names
        )
    return records


def _first_start(spark: SparkSession, position: str | None) -> int:
    """Microseconds since 1970 of the first start recorded under ``position``, which is now if there is none."""
    now = time.time_ns() // 1000
    if position is None:
        return now
    folder = spark._jvm.org.apache.hadoop.fs.Path(position)
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{position}/_SUCCESS")
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        spark.range(1).select(F.lit(now).alias("started")).write.mode("overwrite").parquet(position)
        return now
    return spark.read.parquet(position).first().started


def write_topic(df: DataFrame, servers: str, topic: str) -> None:
    """Publish a ``value`` column to a Kafka topic, one unkeyed record per row."""
    df.select("value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    A (partition, offset) never holds two different records, so copies are
    identical rows and a plain ``distinct`` over the projected columns keeps
    exactly one of each. That plans as a partial/final hash aggregate (copies
    in the same task collapse before the shuffle) instead of the sort-based
    ``first()`` aggregation ``dropDuplicates`` needs for string columns.
    Project the records down to the columns you need first: the shuffle
    carries whatever columns remain, and they must include the key.
    """
    missing = [c for c in ("partition", "offset") if c not in records.columns]
    if missing:
        raise ValueError(f"records lack key columns {missing}")
    return records.distinct()
