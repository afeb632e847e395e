"""Streaming readers for landed message records and change logs.

Files: a folder of Parquet files (or the files and folders in it whose names match a glob, so that a table
may be one file or a folder of part files) read with an explicit schema; ``max_files_per_trigger`` bounds the intake of
each micro-batch. ``follow_records`` counts it in records and can start behind what has landed. Kafka: the same columns
from a Kafka subscription, with ``startingOffsets`` and ``maxOffsetsPerTrigger``; it needs the
Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.landed import LATEST, LandedRecords
from sluice.sources.tables import CHANGES_SCHEMA, MESSAGES_SCHEMA

DEFAULT_TOPICS = ("topup_notify", "topup_retry")


def read_file_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{glob}" if glob else folder)


def read_event_stream(spark: SparkSession, folder: str, topics: Sequence[str] | None = DEFAULT_TOPICS,
                      glob: str | None = "recharge_messages*.parquet",
                      max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Landed message records as a stream, restricted to ``topics`` (None keeps every topic).

    A file stream starts from the earliest file; its read position is kept in the checkpoint of
    the query that consumes it.
    """
    stream = read_file_stream(spark, folder, MESSAGES_SCHEMA, glob, max_files_per_trigger)
    if topics:
        stream = stream.filter(F.col("topic").isin(list(topics)))
    return stream


def follow_records(spark: SparkSession, folder: str, topics: Sequence[str] | None = DEFAULT_TOPICS,
                   starting: str = LATEST, max_records: int | None = 1_000_000,
                   pattern: str = "recharge_messages*.parquet") -> DataFrame:
    """Landed message records as a stream that takes at most ``max_records`` in a micro-batch.

    ``starting`` counts on the first start only: ``latest`` leaves out the records that are there already, ``earliest``
    reads them, too. Later starts go on from the position in the query's checkpoint. With an availableNow trigger a start
    takes one micro-batch; run to the end with ``processAllAvailable`` instead.
    """
    spark.dataSource.register(LandedRecords)
    reader = spark.readStream.format(LandedRecords.name()).option("pattern", pattern).option("starting", starting)
    stream = reader.option("maxRecords", max_records or 0).load(folder)
    return stream.filter(F.col("topic").isin(list(topics))) if topics else stream


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str] = DEFAULT_TOPICS,
                      starting_offsets: str = "latest", max_offsets_per_trigger: int | None = 1_000_000,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` and expose the landed-record columns (value and key as text)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"))


def read_change_stream(spark: SparkSession, folder: str, glob: str | None = "kv_changes*.parquet",
                       max_files_per_trigger: int | None = 1000) -> DataFrame:
    return read_file_stream(spark, folder, CHANGES_SCHEMA, glob, max_files_per_trigger)
