"""Ingestion jobs: decoding, landing, rejects, audits and broker bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import epoch_ms, ts_from_ms, window_start_ms, MINUTE_MS
from devpulse.operators import ingest
from devpulse.plans.common import decoded, decoded_whole, events
from devpulse.session import work_dir
from devpulse.sources import broker
from devpulse.sources.payloads import BROKER_COLUMNS, RECORD_ID, decode_messages, distinct_records, read_payloads
from devpulse.sources.tables import read_table
from devpulse.sources.wire import WIRE_FIELDS


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct broker record with its 19 wire fields and a decoded flag."""
    return decoded_whole(spark, folder).select(
        "topic", "part_no", "msg_offset", "arrival_ts", "payload_bytes", "decoded", *WIRE_FIELDS)


def land_events(spark: SparkSession, folder: str) -> DataFrame:
    """One event per valid distinct broker record, blank device times repaired."""
    return events(spark, folder)


def quarantine_rejects(spark: SparkSession, folder: str, table_path: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Every rejected broker record with the first rule it fails.

    The records are written as a new table with their original value, to
    ``table_path`` or a fresh folder under the checkpoint root, and read from
    there.  With ``strict`` any reject is an error.
    """
    records = decode_messages(read_payloads(spark, folder), ingest.EVENT_FIELDS, (*BROKER_COLUMNS, "value"))
    rejected = (ingest.with_reject_reason(records).filter("reject_reason IS NOT NULL").dropDuplicates(list(RECORD_ID))
                .select(*BROKER_COLUMNS, "payload_bytes", "reject_reason", "value"))
    if strict and not rejected.isEmpty():
        raise ValueError("the payloads hold rejected records")
    path = table_path or work_dir(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).drop("value")


def blank_timestamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records whose device time was blank, without apiKey and simNum."""
    return ingest.blank_time_audit(decoded_whole(spark, folder))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records delivered more than once, with their number of copies."""
    return (read_payloads(spark, folder)
            .groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def repeated_message_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Device messages sent more than once under the same messageId."""
    msgs = decoded(spark, folder, ("deviceId", "messageId"))
    return (msgs.filter(F.col("decoded") & F.col("deviceId").isNotNull()
                        & F.col("messageId").isNotNull())
            .groupBy(F.col("deviceId").alias("device_id"), F.col("messageId").alias("message_id"))
            .agg(F.count(F.lit(1)).alias("sends"),
                 F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival"))
            .filter(F.col("sends") >= 2))


def repair_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Device time in epoch ms of each archived message, blank times repaired."""
    return ingest.archive_time_status(read_table(spark, folder, "message_archive"))


def resume_from_offsets(spark: SparkSession, folder: str, group_id: str = "iot-stat") -> DataFrame:
    """Broker records a consumer group still has to process after a stop."""
    records = distinct_records(read_payloads(spark, folder).select(*RECORD_ID, "arrival_ts"))
    return broker.pending_records(records, read_table(spark, folder, "consumer_offsets"), group_id)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Records each consumer group still has to read, per topic and partition."""
    records = read_payloads(spark, folder).select(*RECORD_ID)
    return broker.consumer_lag(records, read_table(spark, folder, "consumer_offsets"))


def partition_ingest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes and greatest offset per broker partition and arrival minute."""
    ms = epoch_ms("arrival_ts")
    records = read_payloads(spark, folder).select(
        *RECORD_ID,
        window_start_ms(ms, MINUTE_MS).alias("_minute"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint").alias("_bytes"))
    keys = ("topic", "part_no", "_minute")
    # copies are equal in every column: a distinct drops them, partially map-side
    once = records.distinct()
    return (once.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("_bytes").cast("bigint").alias("bytes"),
                 F.max("msg_offset").alias("max_offset"))
            .select("topic", "part_no", ts_from_ms("_minute").alias("minute"),
                    "records", "bytes", "max_offset"))


# SQL (DuckDB dialect, tables as views under their names) stating the result
# of the jobs that need no wire decoding.  Timestamps are UTC without a zone.

REDELIVERED_RECORDS_SQL = """
SELECT topic, part_no, msg_offset, count(*)::BIGINT AS copies
FROM payloads GROUP BY topic, part_no, msg_offset HAVING count(*) > 1
"""

PARTITION_MINUTE_RATES_SQL = """
WITH once AS (
  SELECT DISTINCT topic, part_no, msg_offset, epoch_us(arrival_ts) AS us,
         coalesce(octet_length(value), 0) AS bytes
  FROM payloads)
SELECT topic, part_no, make_timestamp(us - us % 60000000) AS minute,
       count(*)::BIGINT AS records, sum(bytes)::BIGINT AS bytes, max(msg_offset) AS max_offset
FROM once GROUP BY topic, part_no, us - us % 60000000
"""

PENDING_RECORDS_SQL = """
WITH once AS (SELECT DISTINCT topic, part_no, msg_offset, arrival_ts FROM payloads),
commits AS (
  SELECT topic, part_no, max(committed_offset) AS committed_offset
  FROM consumer_offsets WHERE group_id = 'iot-stat' GROUP BY topic, part_no)
SELECT o.topic, o.part_no, o.msg_offset, make_timestamp(epoch_us(o.arrival_ts)) AS arrival_ts
FROM once o LEFT JOIN commits c ON o.topic = c.topic AND o.part_no = c.part_no
WHERE c.committed_offset IS NULL OR o.msg_offset >= c.committed_offset
"""

CONSUMER_LAG_SQL = """
WITH parts AS (
  SELECT topic, part_no, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
  FROM payloads GROUP BY topic, part_no),
groups AS (SELECT DISTINCT group_id FROM consumer_offsets),
commits AS (
  SELECT group_id, topic, part_no, max(committed_offset) AS committed_offset
  FROM consumer_offsets GROUP BY group_id, topic, part_no)
SELECT g.group_id, p.topic, p.part_no, p.end_offset, c.committed_offset,
       CASE WHEN c.committed_offset IS NULL THEN p.end_offset - p.first_offset
            ELSE p.end_offset - c.committed_offset END AS lag
FROM groups g CROSS JOIN parts p
LEFT JOIN commits c ON c.group_id = g.group_id AND c.topic = p.topic AND c.part_no = p.part_no
"""

ARCHIVE_TIME_STATUS_SQL = r"""
SELECT seq, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
       CASE WHEN regexp_full_match(dateTime, '[\x00-\x20]*') THEN epoch_us(arrival_ts) // 1000
            WHEN regexp_full_match(dateTime, '[+-]?[0-9]+') THEN TRY_CAST(dateTime AS BIGINT) END AS event_ms,
       CASE WHEN dateTime IS NULL THEN 'missing'
            WHEN regexp_full_match(dateTime, '[\x00-\x20]*') THEN 'repaired'
            WHEN regexp_full_match(dateTime, '[+-]?[0-9]+') AND TRY_CAST(dateTime AS BIGINT) IS NOT NULL THEN 'ok'
            ELSE 'bad' END AS status
FROM message_archive
"""
