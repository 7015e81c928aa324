"""Publishing to topics and the console, and fanning one result out to sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_topic_rows(lines: DataFrame, line: str = "line", key: str | None = None) -> DataFrame:
    """Rows shaped for the Kafka sink: UTF-8 ``value`` and optional ``key``."""
    cols = [F.encode(F.col(line), "UTF-8").alias("value")]
    if key:
        cols.append(F.encode(F.col(key), "UTF-8").alias("key"))
    return lines.select(*cols)


def write_topic(lines: DataFrame, bootstrap: str, topic: str, line: str = "line",
                key: str | None = None) -> None:
    """Publish a batch of text lines to a Kafka topic (needs the Kafka connector)."""
    (to_topic_rows(lines, line, key).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save())


def start_topic_stream(lines: DataFrame, bootstrap: str, topic: str, checkpoint: str,
                       line: str = "line", key: str | None = None):
    """Publish a stream of text lines to a Kafka topic; delivery is at least once."""
    return (to_topic_rows(lines, line, key).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def start_console(stream: DataFrame, label: str, checkpoint: str | None = None):
    """Print a streaming result with a label, for debugging."""
    writer = stream.writeStream.format("console").queryName(label).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def fan_out(sinks: Mapping[str, Callable[[DataFrame, int], None]]) -> Callable[[DataFrame, int], None]:
    """One ``foreachBatch`` function that persists the batch once and writes every sink."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for sink in sinks.values():
                sink(batch, batch_id)
        finally:
            batch.unpersist()
    return write
