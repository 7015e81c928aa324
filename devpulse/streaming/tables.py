"""Window tables that a stream of landed events keeps up to date.

No window ever refuses a late event.  Each micro-batch adds its own partial
counts, and writes anew the rows of the windows they fall in; readers take the
newest row of each window.  So the tables equal a batch computation over all
events landed so far, however these were spread over batches, runs and
partitions, and a repeated batch only overwrites its own folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions.columns import DAY_MS
from devpulse.operators import windows
from devpulse.operators.views import latest_per_key
from devpulse.sinks.files import make_folder
from devpulse.sources.broker import PARTITION_KEY
from devpulse.streaming.landing import EVENT_SCHEMA, batch_folder

STATISTICS_SCHEMA = ("size_minutes int, window_start timestamp, window_end timestamp, device_id string, data_type string, "
                     "product_key string, first_event_ms bigint, last_arrival_ms bigint, msg_count bigint, traffic_bytes bigint, revision bigint")
PRODUCTS_SCHEMA = "window_start timestamp, window_end timestamp, product_key string, event_count bigint, revision bigint"
PROGRESS_SCHEMA = "topic string, part_no int, reached timestamp, revision bigint"

STATISTICS_KEY = ("size_minutes", "window_start", "device_id", "data_type")
PRODUCTS_KEY = ("window_start", "product_key")


def start_tables(spark: SparkSession, landed: str, root: str, checkpoint: str, trigger: dict, seconds: int = 300) -> StreamingQuery:
    """Keep statistics, product counts and progress under ``root`` in step with the landed events."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str) -> DataFrame:
            path = batch_folder(f"{root}/{name}", batch_id)
            rows.write.mode("overwrite").parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        def earlier(part: DataFrame, name: str, start_ms) -> DataFrame | None:
            """Parts of earlier batches that can share a window with this one's."""
            if not batch_id:
                return None
            first, last = part.agg(F.min(start_ms), F.max(start_ms)).first()
            return (spark.read.schema(part.schema).parquet(f"{root}/{name}/*").filter(F.col("part") < batch_id)
                    .filter(start_ms.between((first or 0) - DAY_MS, (last or 0) + DAY_MS)))

        number = F.lit(batch_id).cast("long")
        part = write(windows.partial_stats(batch).withColumn("part", number), "partials")
        rows = windows.rolled_up(part, earlier=earlier(part, "partials", F.col("start_ms")))
        write(rows.withColumn("revision", number), "statistics")

        part = write(windows.product_counts(batch, seconds).withColumn("part", number), "product_partials")
        before = earlier(part, "product_partials", F.unix_millis("window_start"))
        rows = part if before is None else part.unionByName(before.join(part.select(*PRODUCTS_KEY), list(PRODUCTS_KEY), "left_semi"))
        rows = rows.groupBy("window_start", "window_end", "product_key").agg(F.sum("event_count").alias("event_count"))
        write(rows.withColumn("revision", number), "product_counts")
        write(batch.groupBy(*PARTITION_KEY).agg(F.max("arrival_ts").alias("reached")).withColumn("revision", number), "progress")

    make_folder(spark, f"{landed}/events")
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{landed}/events/*")
    return (events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _revisions(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    make_folder(spark, f"{root}/{name}")
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/{name}")


def newest(revisions: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The newest row of each key.  A single batch has one of each, so a table it wrote alone is taken as it is."""
    if len({os.path.dirname(file) for file in revisions.inputFiles()}) < 2:
        return revisions
    return latest_per_key(revisions, list(key), F.col("revision")).select(*revisions.columns)


def statistics(spark: SparkSession, root: str) -> DataFrame:
    """The newest row of each window, device and type, for all window sizes, with its ``revision``."""
    return newest(_revisions(spark, root, "statistics", STATISTICS_SCHEMA), STATISTICS_KEY)


def product_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest count of each window and product, with its ``revision``."""
    return newest(_revisions(spark, root, "product_counts", PRODUCTS_SCHEMA), PRODUCTS_KEY)


def progress(spark: SparkSession, root: str) -> DataFrame:
    """How far each broker partition was read, by batch."""
    return _revisions(spark, root, "progress", PROGRESS_SCHEMA)
