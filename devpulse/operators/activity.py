"""Per-device analytics over events and decoded records.

Ordered per-device scans (sessions, online-flag transitions) never put a
device's whole history into one task: each device's timeline is cut into
time buckets, the scan runs per (device, bucket), and only the bucket edges
are stitched together in a second pass over one summary row per bucket.
A device that sends a third of all records is thus spread over as many
tasks as it has buckets.

Per-device summaries use aggregations with map-side partial aggregation,
which absorbs hot devices without any special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import HOUR_MS, MINUTE_MS, epoch_ms, local_date_of_ts, parse_duration_ms, ts_from_ms

BROKER_ORDER = ("arrival_ts", "topic", "part_no", "msg_offset")
# Ten minutes of one device is a small slice of all rows even for a device
# sending a third of them, while a device has at most 144 buckets a day.
DEFAULT_BUCKET_MS = 10 * MINUTE_MS


def _order() -> Column:
    return F.struct(*[F.col(c) for c in BROKER_ORDER])


def sessions(events: DataFrame, gap="30 minutes", bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Bursts of activity per device, split where silences reach ``gap``.

    A session starts at a device's first event and at each event arriving
    at least ``gap`` after the previous one.  session_end is the last
    arrival plus ``gap``.
    """
    gap_ms = parse_duration_ms(gap)
    ev = events.select("device_id", "data_type", "payload_bytes",
                       epoch_ms("arrival_ts").alias("_t"))
    ev = ev.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_ms)))
    w = Window.partitionBy("device_id", "_b").orderBy("_t")
    ev = ev.withColumn("_prev", F.lag("_t").over(w))
    ev = ev.withColumn("_new", (F.col("_prev").isNull()
                                | (F.col("_t") - F.col("_prev") >= F.lit(gap_ms))).cast("int"))
    ev = ev.withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)))
    # one row per session piece inside a bucket
    pieces = (ev.groupBy("device_id", "_b", "_local")
              .agg(F.min("_t").alias("_start"), F.max("_t").alias("_last"),
                   F.count(F.lit(1)).alias("_n"),
                   F.sum("payload_bytes").alias("_bytes"),
                   F.collect_set("data_type").alias("_types")))
    # stitch pieces: a piece continues the previous one when the silence is below gap
    wp = Window.partitionBy("device_id").orderBy("_start")
    pieces = pieces.withColumn("_prev_last", F.lag("_last").over(wp))
    pieces = pieces.withColumn(
        "_sid", F.sum((F.col("_prev_last").isNull()
                       | (F.col("_start") - F.col("_prev_last") >= F.lit(gap_ms))).cast("int"))
        .over(wp.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = (pieces.groupBy("device_id", "_sid")
           .agg(F.min("_start").alias("_start"), F.max("_last").alias("_last"),
                F.sum("_n").alias("msg_count"), F.sum("_bytes").cast("bigint").alias("traffic_bytes"),
                F.size(F.array_distinct(F.flatten(F.collect_list("_types")))).cast("bigint")
                .alias("data_types")))
    return out.select("device_id", ts_from_ms("_start").alias("session_start"),
                      ts_from_ms(F.col("_last") + F.lit(gap_ms)).alias("session_end"),
                      "msg_count", "traffic_bytes", "data_types")


def flag_transitions(records: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Moments when a device's online flag changes between '1' and '0'.

    ``records`` has deviceId, onLine and the broker coordinates.  Within a
    (device, bucket) the previous flag comes from ``lag``.  Only the first
    and last record of each bucket then go through a second, per-device
    pass, where the first record of a bucket finds the last flag of the
    previous non-empty bucket.  Both passes read one windowed frame, so the
    input is scanned and shuffled once.
    """
    rec = (records.filter(F.col("deviceId").isNotNull() & F.col("onLine").isin("1", "0"))
           .select(F.col("deviceId").alias("device_id"), F.col("onLine").alias("_state"),
                   *BROKER_ORDER)
           .withColumn("_b", F.floor(epoch_ms("arrival_ts") / F.lit(bucket_ms))))
    w = Window.partitionBy("device_id", "_b").orderBy(*BROKER_ORDER)
    w_back = Window.partitionBy("device_id", "_b").orderBy(*[F.desc(c) for c in BROKER_ORDER])
    rec = (rec.withColumn("_prev", F.lag("_state").over(w))
           .withColumn("_first", F.row_number().over(w) == 1)
           .withColumn("_last", F.row_number().over(w_back) == 1))
    inner = rec.filter(~F.col("_first"))
    edges = rec.filter(F.col("_first") | F.col("_last"))
    we = Window.partitionBy("device_id").orderBy("_b", *BROKER_ORDER)
    firsts = (edges.withColumn("_prev", F.lag("_state").over(we)).filter(F.col("_first")))
    both = inner.unionByName(firsts)
    changes = both.filter(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_state")))
    return changes.select("device_id", F.col("arrival_ts").alias("changed_at"), "msg_offset",
                          "part_no", F.col("_prev").alias("from_state"),
                          F.col("_state").alias("to_state"))


def clock_lag(events: DataFrame) -> DataFrame:
    """Per device: how far device clocks lag behind arrival (non-blank, non-zero times)."""
    ev = events.filter(~F.col("blank_time") & (F.col("event_ms") != 0))
    lag = F.try_subtract(epoch_ms("arrival_ts"), F.col("event_ms"))
    ev = ev.select("device_id", lag.alias("_lag"))
    return (ev.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("_lag").alias("min_lag_ms"), F.max("_lag").alias("max_lag_ms"),
                 F.avg(F.col("_lag").cast("double")).alias("avg_lag_ms"),
                 F.avg((F.abs(F.col("_lag").cast("double")) > F.lit(float(HOUR_MS))).cast("double"))
                 .alias("off_share")))


def late_messages(events: DataFrame, threshold="1 hour") -> DataFrame:
    """Events whose device time lies more than ``threshold`` behind arrival."""
    limit = parse_duration_ms(threshold)
    arrival = epoch_ms("arrival_ts")
    ev = events.filter(~F.col("blank_time") & (F.col("event_ms") != 0)).select(
        "topic", "part_no", "msg_offset", "device_id", "event_ms",
        arrival.alias("arrival_ms"),
        F.try_subtract(arrival, F.col("event_ms")).alias("lag_ms"))
    return ev.filter(F.col("lag_ms") > F.lit(limit))


def first_last_seen(events: DataFrame) -> DataFrame:
    """When each device was first and last heard, its volume and last product."""
    return (events.groupBy("device_id")
            .agg(F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("msg_count"),
                 F.sum("payload_bytes").cast("bigint").alias("traffic_bytes"),
                 F.coalesce(F.max_by("product_key", F.when(F.col("product_key") != "", _order())),
                            F.lit("")).alias("last_product")))


def product_switches(events: DataFrame) -> DataFrame:
    """Devices that reported two or more non-empty products.

    First reduced per (device, product) to the first and last event, then
    per device over those few rows: the earliest product is the first, the
    next product to appear gives the switch time.
    """
    per_product = (events.filter(F.col("product_key") != "")
                   .groupBy("device_id", "product_key")
                   .agg(F.min(_order()).alias("_first"), F.max(_order()).alias("_last")))
    per_device = (per_product.groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("products"),
                       F.array_sort(F.collect_list(F.struct(F.col("_first").alias("o"),
                                                            F.col("product_key").alias("p"))))
                       .alias("_firsts"),
                       F.max_by("product_key", "_last").alias("last_product")))
    return (per_device.filter(F.col("products") >= 2)
            .select("device_id", "products",
                    F.col("_firsts")[0]["p"].alias("first_product"),
                    "last_product",
                    F.col("_firsts")[1]["o"]["arrival_ts"].alias("switch_time")))


def type_mix(events: DataFrame) -> DataFrame:
    """Share of each message type in each device's events.

    The window runs over the per-type counts of a device, a handful of rows.
    """
    counts = events.groupBy("device_id", "data_type").agg(F.count(F.lit(1)).alias("msg_count"))
    total = F.sum("msg_count").over(Window.partitionBy("device_id"))
    return counts.withColumn("share", F.col("msg_count") / total)


# A decimal number as devices send coordinates: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _decimal(c: str) -> Column:
    return F.when(F.col(c).rlike(DECIMAL_PATTERN), F.col(c).try_cast("double"))


def last_positions(records: DataFrame) -> DataFrame:
    """Latest usable position per device, in broker arrival order."""
    lon, lat = _decimal("longitude"), _decimal("latitude")
    usable = (records.filter(F.col("decoded") & F.col("deviceId").isNotNull())
              .select(F.col("deviceId").alias("device_id"), lon.alias("longitude"),
                      lat.alias("latitude"), F.col("curMapType").alias("map_type"), *BROKER_ORDER)
              .filter(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
                      & ~((F.col("longitude") == 0) & (F.col("latitude") == 0))))
    last = (usable.groupBy("device_id")
            .agg(F.max_by(F.struct("longitude", "latitude", "map_type", "arrival_ts"), _order())
                 .alias("_p")))
    return last.select("device_id", F.col("_p.longitude").alias("longitude"),
                       F.col("_p.latitude").alias("latitude"), F.col("_p.map_type").alias("map_type"),
                       F.col("_p.arrival_ts").alias("reported_at"))


def alarms(records: DataFrame, zone_hours: int = 8) -> DataFrame:
    """Alarms per device, alarm code and local calendar day."""
    raised = records.filter(F.col("decoded") & F.col("deviceId").isNotNull()
                            & F.col("alarm").isNotNull() & (F.col("alarm") != ""))
    return (raised.groupBy(F.col("deviceId").alias("device_id"), "alarm",
                           local_date_of_ts("arrival_ts", zone_hours).alias("local_date"))
            .agg(F.count(F.lit(1)).alias("alarms"), F.min("arrival_ts").alias("first_at"),
                 F.max("arrival_ts").alias("last_at")))


def cohorts(events: DataFrame, zone_hours: int = 8) -> DataFrame:
    """Per day of first contact and day of activity: active devices, devices of the cohort, and messages.

    Events are reduced to a row for each device and day first, so a busy device
    weighs no more than another.
    """
    days = (events.groupBy("device_id", local_date_of_ts("arrival_ts", zone_hours).alias("active_date"))
            .agg(F.count(F.lit(1)).alias("msg_count")))
    dated = days.withColumn("first_date", F.min("active_date").over(Window.partitionBy("device_id")))
    per_day = dated.groupBy("first_date", "active_date").agg(F.count(F.lit(1)).alias("devices"), F.sum("msg_count").alias("msg_count"))
    whole = F.max(F.when(F.col("active_date") == F.col("first_date"), F.col("devices"))).over(Window.partitionBy("first_date"))
    return per_day.select("first_date", "active_date", "devices", whole.alias("cohort_devices"), "msg_count")


def sim_traffic(messages: DataFrame, zone_hours: int = 8) -> DataFrame:
    """Messages, bytes and distinct devices per SIM card and local calendar month; no SIM, no row."""
    month = F.trunc(local_date_of_ts("arrival_ts", zone_hours), "month")
    per_device = (messages.filter(F.col("simNum") != "").groupBy(F.col("simNum").alias("sim_num"), month.alias("month"), "deviceId")
                  .agg(F.count(F.lit(1)).alias("messages"), F.sum("payload_bytes").alias("traffic_bytes")))
    return per_device.groupBy("sim_num", "month").agg(
        F.sum("messages").alias("messages"), F.sum("traffic_bytes").alias("traffic_bytes"), F.count("deviceId").alias("devices"))
