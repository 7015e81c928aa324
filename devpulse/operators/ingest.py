"""Ingestion: validation, timestamp repair, events, rejects and audits.

A decoded broker record becomes an event when it decodes, carries a device,
product and message type, and its device time is either blank or a strict
64-bit integer.  A blank device time is repaired with the arrival time in
epoch milliseconds.  Every other record is rejected with the first rule it
fails, so each record lands in exactly one of the event and reject tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import epoch_ms, is_blank, is_strict_long, parse_strict_long

# Fields of the wire message that events need.
EVENT_FIELDS = ("deviceId", "productKey", "dataType", "dateTime")

EVENT_COLUMNS = ("topic", "part_no", "msg_offset", "arrival_ts", "device_id", "product_key",
                 "data_type", "event_ms", "payload_bytes", "blank_time")

# Reject reasons, in the order the rules are checked.
REJECT_REASONS = ("null_value", "undecodable", "missing_device", "missing_product",
                  "missing_type", "missing_time", "bad_time")


def reject_reason(null_value: Column | None = None, decoded: Column | None = None) -> Column:
    """The first failed validation rule of a decoded message, null when valid."""
    rule = F
    if null_value is not None:
        rule = rule.when(null_value, F.lit("null_value"))
    if decoded is not None:
        rule = rule.when(~decoded, F.lit("undecodable"))
    time = F.col("dateTime")
    return (rule.when(F.col("deviceId").isNull(), F.lit("missing_device"))
            .when(F.col("productKey").isNull(), F.lit("missing_product"))
            .when(F.col("dataType").isNull(), F.lit("missing_type"))
            .when(time.isNull(), F.lit("missing_time"))
            .when(~(is_blank(time) | is_strict_long(time)), F.lit("bad_time")))


def repaired_event_ms(time: Column, arrival_ts: Column) -> Column:
    """Device time in epoch ms: arrival time when blank, else the strict integer."""
    return F.when(is_blank(time), epoch_ms(arrival_ts)).otherwise(parse_strict_long(time))


def with_reject_reason(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reject_reason", reject_reason(F.col("null_value"), F.col("decoded")))


def to_events(decoded: DataFrame) -> DataFrame:
    """Valid decoded broker records as events (one row per input row)."""
    valid = decoded.filter(
        F.col("decoded") & F.col("deviceId").isNotNull() & F.col("productKey").isNotNull()
        & F.col("dataType").isNotNull() & F.col("dateTime").isNotNull()
        & (is_blank("dateTime") | is_strict_long("dateTime")))
    return valid.select(
        "topic", "part_no", "msg_offset", "arrival_ts",
        F.col("deviceId").alias("device_id"),
        F.col("productKey").alias("product_key"),
        F.col("dataType").alias("data_type"),
        repaired_event_ms(F.col("dateTime"), F.col("arrival_ts")).alias("event_ms"),
        "payload_bytes",
        is_blank("dateTime").alias("blank_time"),
    )


def with_believable_time(decoded: DataFrame) -> DataFrame:
    """Events of records whose device time validation refused, which must have all other fields.

    White space around an integer is ignored; without an integer, the arrival
    time counts.
    """
    time = parse_strict_long(F.regexp_replace("dateTime", r"\A[\x00-\x20]+|[\x00-\x20]+\z", ""))
    return decoded.withColumns({
        "device_id": F.col("deviceId"), "product_key": F.col("productKey"), "data_type": F.col("dataType"),
        "event_ms": F.coalesce(time, epoch_ms("arrival_ts")), "blank_time": F.lit(False)})


def rejects(decoded: DataFrame) -> DataFrame:
    """Records that fail validation, with the first failed rule."""
    return (with_reject_reason(decoded)
            .filter(F.col("reject_reason").isNotNull())
            .select("topic", "part_no", "msg_offset", "arrival_ts", "payload_bytes", "reject_reason"))


def blank_time_audit(decoded: DataFrame) -> DataFrame:
    """Decoded records whose device time was blank, without apiKey and simNum."""
    fields = [f for f in decoded.columns
              if f not in ("null_value", "payload_bytes", "decoded", "apiKey", "simNum")]
    return decoded.filter(F.col("decoded") & is_blank("dateTime")).select(*fields)


def archive_time_status(archive: DataFrame) -> DataFrame:
    """Device time and repair status of each archived message.

    status is 'repaired' (blank, arrival time used), 'ok' (strict integer),
    'missing' (null) or 'bad'; event_ms is null for the last two.
    """
    time = F.col("dateTime")
    status = (F.when(time.isNull(), F.lit("missing"))
              .when(is_blank(time), F.lit("repaired"))
              .when(is_strict_long(time), F.lit("ok"))
              .otherwise(F.lit("bad")))
    return archive.select(
        "seq", "arrival_ts",
        repaired_event_ms(time, F.col("arrival_ts")).alias("event_ms"),
        status.alias("status"),
    )


def archive_events(archive: DataFrame) -> DataFrame:
    """Valid archived messages as events keyed by ``seq``."""
    valid = archive.filter(reject_reason().isNull())
    return valid.select(
        "seq", "arrival_ts",
        F.col("deviceId").alias("device_id"),
        F.col("productKey").alias("product_key"),
        F.col("dataType").alias("data_type"),
        repaired_event_ms(F.col("dateTime"), F.col("arrival_ts")).alias("event_ms"),
        "payload_bytes",
        is_blank("dateTime").alias("blank_time"),
    )


def stamp_arrival(payloads: DataFrame, column: str | None = None) -> DataFrame:
    """Give each record the time that decides its window, stored once as ``arrival_ts``.

    With ``column`` the broker's own timestamp is used, which makes results
    replayable; without it the processing clock (``current_timestamp``,
    fixed per micro-batch) stamps the records.
    """
    stamp = F.col(column).cast("timestamp") if column else F.current_timestamp()
    return payloads.withColumn("arrival_ts", stamp)


def validate(decoded: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split decoded records into (events, rejects).

    ``on_error="fail"`` checks the input first and raises on the first
    rejected record, as a service that cannot accept bad input would.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    rejected = rejects(decoded)
    if on_error == "fail":
        first = rejected.limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"rejected record {r.topic}/{r.part_no}/{r.msg_offset}: {r.reject_reason}")
    return to_events(decoded), rejected
