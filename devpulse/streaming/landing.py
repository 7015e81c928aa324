"""Landing: each broker record once, in the event table or the quarantine table.

Records are known by their offsets.  After every micro-batch the offsets landed
so far are kept as intervals per broker partition; a partition whose offsets have
no gaps needs a single one, so the next batch tells repeated records without
reading the landed tables.  Nothing depends on arrival times: a record lands
however old it is, and whichever run brings it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions.columns import is_blank
from devpulse.operators import ingest
from devpulse.sinks.files import path_exists
from devpulse.sources import broker
from devpulse.sources.payloads import BROKER_COLUMNS, RECORD_ID, decode_messages

EVENT_SCHEMA = ("topic string, part_no int, msg_offset bigint, arrival_ts timestamp, device_id string, product_key string, "
                "data_type string, event_ms bigint, payload_bytes bigint, blank_time boolean")
REJECT_SCHEMA = ("topic string, part_no int, msg_offset bigint, arrival_ts timestamp, payload_bytes bigint, reject_reason string, "
                 "value binary")

# Reasons that a record can be landed in spite of.
TIME_REASONS = ("missing_time", "bad_time")


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch-{batch_id:012d}"


def decoded_for_landing(payloads: DataFrame) -> DataFrame:
    """Records with the fields and the reject reason that decide where they land.

    The value stays only with rejected records, which are kept as they came, and
    with those whose device time is blank, which are audited with all fields.
    """
    decoded = ingest.with_reject_reason(decode_messages(payloads, ingest.EVENT_FIELDS, (*BROKER_COLUMNS, "value")))
    return decoded.withColumn("value", F.when(F.col("reject_reason").isNotNull() | is_blank("dateTime"), F.col("value")))


def one_of_each_record(records: DataFrame, parts: int = 0) -> DataFrame:
    """One copy of each broker record.

    Records are shuffled first: otherwise each task would sort all that it
    reads, to look for copies among them.  They are sorted by offset first, which
    tells most of them apart.  They go to ``parts`` partitions if the session has
    fewer, so that a task need not hold more of a large input than of a small one.
    """
    more = [parts] if parts > int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return records.repartition(*more, *RECORD_ID).dropDuplicates(list(reversed(RECORD_ID)))


def start_landing(payloads: DataFrame, root: str, checkpoint: str, strict: bool = False, trigger: dict | None = None,
                  group_id: str = "iot-stat") -> StreamingQuery:
    """Land a stream of broker payloads in tables under ``root``.

    ``events`` holds the valid records, ``quarantine`` the others with their
    reason and original value, and ``blank_time_audit`` the decoded records whose
    device time was blank.  A repeated micro-batch overwrites its own folders,
    and the offsets that ``group_id`` has processed are noted in
    ``consumer_offsets`` after all else, so restarts neither lose nor repeat
    records.  With ``strict`` a rejected record fails the batch before it writes.
    """
    spark = payloads.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed = spark.read.parquet(batch_folder(f"{root}/landed_offsets", batch_id - 1)) if batch_id else None
        fresh = broker.outside_intervals(batch, landed) if landed else batch
        new = one_of_each_record(decoded_for_landing(fresh), batch.rdd.getNumPartitions()).persist()
        try:
            rejected = new.filter("reject_reason IS NOT NULL")
            if strict and not rejected.isEmpty():
                raise ValueError(f"batch {batch_id} holds rejected records")
            tables = {
                "events": ingest.to_events(new),
                "quarantine": rejected.select(*BROKER_COLUMNS, "payload_bytes", "reject_reason", "value"),
                "blank_time_audit": ingest.blank_time_audit(decode_messages(new.filter(is_blank("dateTime")))),
                "landed_offsets": broker.offset_intervals(new, landed),
                "consumer_offsets": broker.commit_rows(new, group_id, f"batch {batch_id}"),
            }
            for name, rows in tables.items():
                if name == "events" and path_exists(spark, batch_folder(f"{root}/{name}", batch_id) + "/_SUCCESS"):
                    continue  # streams that follow the events know its files by name
                rows.write.mode("overwrite").parquet(batch_folder(f"{root}/{name}", batch_id))
        finally:
            new.unpersist()

    return (payloads.select(*BROKER_COLUMNS, "value").writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def landed_events(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{root}/events/*")


def _replayed(spark: SparkSession, root: str) -> DataFrame:
    """Records that replays have moved to the event table, with the reason they were quarantined for."""
    paths = [replay_folder(root, i) for i in range(complete_replays(spark, root))]
    schema = f"{EVENT_SCHEMA}, reject_reason string"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replay_folder(root: str, number: int) -> str:
    return f"{root}/events/replay-{number:06d}"


def complete_replays(spark: SparkSession, root: str) -> int:
    return next(i for i in count() if not path_exists(spark, f"{replay_folder(root, i)}/_SUCCESS"))


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records, without those that a replay has landed since."""
    rejects = spark.read.schema(REJECT_SCHEMA).parquet(f"{root}/quarantine/*")
    return rejects.join(_replayed(spark, root).select(*RECORD_ID), list(RECORD_ID), "left_anti").select(*rejects.columns)


def replay_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Land the quarantined records whose only fault is their device time; returns all that were ever replayed.

    A time that is an integer but for white space around it counts; any other
    gives way to the arrival time.  The records' place among the events also
    takes them out of the quarantine table, so a single write moves them, whole
    or not at all, and a repeated replay finds nothing to move.
    """
    number = complete_replays(spark, root)
    rejects = quarantined(spark, root).filter(F.col("reject_reason").isin(*TIME_REASONS))
    if not rejects.isEmpty():
        decoded = decode_messages(rejects, ingest.EVENT_FIELDS, (*BROKER_COLUMNS, "reject_reason"))
        (ingest.with_believable_time(decoded).select(*spark.createDataFrame([], EVENT_SCHEMA).columns, "reject_reason")
         .write.mode("overwrite").parquet(replay_folder(root, number)))
    return _replayed(spark, root)


def landed_tables(spark: SparkSession, root: str) -> DataFrame:
    """The event, quarantine and audit tables as one, told apart by ``target``."""
    events, rejects = landed_events(spark, root), quarantined(spark, root).drop("value")
    audit = spark.read.parquet(f"{root}/blank_time_audit/*").selectExpr(
        *BROKER_COLUMNS, "deviceId AS device_id", "productKey AS product_key", "dataType AS data_type")
    tables = [t.selectExpr(f"'{name}' AS target", "*") for name, t in (("event", events), ("quarantine", rejects), ("audit", audit))]
    return tables[0].unionByName(tables[1], allowMissingColumns=True).unionByName(tables[2], allowMissingColumns=True)
