"""Streaming payload sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.sinks.files import is_folder
from devpulse.sources.broker import pending_records

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def file_payload_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Payload files landing in ``folder`` as a stream (a replayable broker feed)."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored payload table, one file or a folder of part files, as a stream."""
    path = f"{folder}/{name}.parquet"
    if is_folder(spark, path):
        return file_payload_stream(spark, path)
    return file_payload_stream(spark, folder, f"{name}.parquet")


def kafka_payload_stream(spark: SparkSession, bootstrap: str, topics: str,
                         starting_offsets: str = "earliest", **options) -> DataFrame:
    """Broker records from Kafka, renamed to the payload layout.

    ``starting_offsets`` takes the JSON of
    :func:`devpulse.sources.broker.kafka_starting_offsets` to resume a group.
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("arrival_ts"), F.col("key").alias("msg_key"), "value")


def from_committed(payloads: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """A payload stream resumed at a consumer group's committed offsets.

    A stream-static join against the group's commits keeps records at or
    above the commit of their partition; partitions without a commit are
    read from the start.  (A Kafka source resumes with ``startingOffsets``
    instead.)
    """
    return pending_records(payloads, offsets, group_id)
