"""Window statistics jobs over the landed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import catalog, records, windows
from devpulse.plans.common import archived_events, events
from devpulse.session import work_dir
from devpulse.sinks.topic import write_topic
from devpulse.sources.tables import read_table


def window_stats(spark: SparkSession, folder: str, size, offset=0) -> DataFrame:
    """Device statistics over tumbling windows of the landed events."""
    return windows.device_stats(events(spark, folder), size, offset)


def ten_minute_device_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes per device and type in each ten-minute window of arrival."""
    return window_stats(spark, folder, "10 minutes")


def half_day_device_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Device statistics over twelve-hour windows with edges at 04:00 and 16:00 UTC."""
    return window_stats(spark, folder, "12 hours", "4 hours")


def local_day_device_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Device statistics per UTC+8 calendar day (one-day windows from 16:00 UTC)."""
    return window_stats(spark, folder, "1 day", "16 hours")


def eight_hour_device_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Device statistics per third of a day, windows from 00:00, 08:00 and 16:00 UTC."""
    return window_stats(spark, folder, "8 hours")


def product_window_counts(spark: SparkSession, folder: str, seconds: int = 300) -> DataFrame:
    """Messages per product per tumbling window of ``seconds``."""
    return windows.product_counts(events(spark, folder), seconds)


def sliding_device_rates(spark: SparkSession, folder: str, size="1 hour",
                         slide="10 minutes") -> DataFrame:
    """Messages and bytes per device over one-hour windows sliding every ten minutes."""
    return windows.sliding_device_rates(events(spark, folder), size, slide)


def archive_backfill_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute device statistics backfilled from the archive of decoded messages."""
    return windows.device_stats(archived_events(spark, folder), "10 minutes",
                                order=("arrival_ts", "seq"))


def unified_ten_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute statistics over archived and live messages as one history.

    Archive rows sort before broker rows at equal arrival time; each source
    counts its own rows once, so a message present in both counts twice.
    """
    live = events(spark, folder).select(
        "arrival_ts", F.lit(1).alias("src"), F.lit(None).cast("bigint").alias("seq"),
        "topic", "part_no", "msg_offset", "device_id", "product_key", "data_type",
        "event_ms", "payload_bytes")
    archived = archived_events(spark, folder).select(
        "arrival_ts", F.lit(0).alias("src"), "seq",
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("part_no"),
        F.lit(None).cast("bigint").alias("msg_offset"), "device_id", "product_key", "data_type",
        "event_ms", "payload_bytes")
    order = ("arrival_ts", "src", "seq", "topic", "part_no", "msg_offset")
    return windows.device_stats(live.unionByName(archived), "10 minutes", order=order)


def product_counts_named(spark: SparkSession, folder: str, seconds: int = 300) -> DataFrame:
    """Product window counts with the catalog display name (null when unknown)."""
    counts = windows.product_counts(events(spark, folder), seconds)
    named = catalog.with_product_names(counts, read_table(spark, folder, "product_catalog"))
    return named.select("window_start", "window_end", "product_key", "event_count", "product_name")


def tuple_text_records(spark: SparkSession, folder: str, bootstrap: str | None = None, topic: str = "device-statistics",
                       path: str | None = None) -> DataFrame:
    """Each ten-minute statistic as a tuple text line, published to a topic.

    Without a broker (``bootstrap``) the lines are appended to a log of text
    files at ``path``, or in a fresh folder under the checkpoint root.
    """
    lines = records.tuple_text(ten_minute_device_stats(spark, folder))
    if bootstrap:
        write_topic(lines, bootstrap, topic)
    else:
        lines.select("line").write.mode("append").text(path or work_dir(spark, "topic-lines"))
    return lines


def export_json_lines(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Ten-minute statistics as JSON lines with UTC date-time text, written as text files.

    The lines go to ``path``, or to a fresh folder under the checkpoint root.
    """
    lines = records.json_lines(ten_minute_device_stats(spark, folder))
    lines.select("json").write.mode("overwrite").text(path or work_dir(spark, "json-lines"))
    return lines


# SQL (DuckDB dialect) stating the archive backfill's result: valid archived
# messages, ten-minute windows, first values in (arrival, seq) order.
ARCHIVE_TEN_MINUTE_STATS_SQL = r"""
WITH a AS (SELECT *, epoch_us(arrival_ts) // 1000 AS arrival_ms FROM message_archive),
v AS (
  SELECT seq, arrival_ms, deviceId AS device_id, productKey AS product_key, dataType AS data_type,
         payload_bytes,
         CASE WHEN regexp_full_match(dateTime, '[\x00-\x20]*') THEN arrival_ms
              ELSE TRY_CAST(dateTime AS BIGINT) END AS event_ms
  FROM a
  WHERE deviceId IS NOT NULL AND productKey IS NOT NULL AND dataType IS NOT NULL AND dateTime IS NOT NULL
    AND (regexp_full_match(dateTime, '[\x00-\x20]*')
         OR (regexp_full_match(dateTime, '[+-]?[0-9]+') AND TRY_CAST(dateTime AS BIGINT) IS NOT NULL)))
SELECT make_timestamp((arrival_ms - arrival_ms % 600000) * 1000) AS window_start,
       make_timestamp((arrival_ms - arrival_ms % 600000 + 600000) * 1000) AS window_end,
       device_id, data_type,
       coalesce(first(product_key ORDER BY arrival_ms, seq) FILTER (WHERE product_key <> ''), '') AS product_key,
       coalesce(first(event_ms ORDER BY arrival_ms, seq) FILTER (WHERE event_ms <> 0), 0) AS first_event_ms,
       max(arrival_ms) AS last_arrival_ms,
       count(*)::BIGINT AS msg_count,
       sum(payload_bytes)::BIGINT AS traffic_bytes
FROM v
GROUP BY arrival_ms - arrival_ms % 600000, device_id, data_type
"""
