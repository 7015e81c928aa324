"""Tumbling-window statistics over events.

``device_stats`` computes five measures per window, device and message type
(product is not part of the key):

* ``product_key``    – the first non-empty product in arrival order, else ''.
* ``first_event_ms`` – the first non-zero device time in arrival order, else 0
  (the first one, not the minimum).
* ``last_arrival_ms``– the greatest arrival time in epoch milliseconds.
* ``msg_count``      – number of events.
* ``traffic_bytes``  – sum of encoded message sizes.

Windows are half-open and aligned to the epoch plus an offset, computed with
integer arithmetic on epoch milliseconds, so they match Spark's ``window``
function and do not depend on the session time zone.  The aggregation is
partial (map-side) and final around one hash-partitioned shuffle on
(window, device, type); a hot device is spread over its windows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import epoch_ms, parse_duration_ms, ts_from_ms, window_start_ms

BROKER_ORDER = ("arrival_ts", "topic", "part_no", "msg_offset")

STATS_COLUMNS = ("window_start", "window_end", "device_id", "data_type", "product_key",
                 "first_event_ms", "last_arrival_ms", "msg_count", "traffic_bytes")


def with_window(df: DataFrame, size_ms: int, offset_ms: int = 0, ts: str = "arrival_ts",
                name: str = "_ws") -> DataFrame:
    """Add the start (epoch ms) of the tumbling window of ``size_ms`` holding ``ts``."""
    return df.withColumn(name, window_start_ms(epoch_ms(ts), size_ms, offset_ms))


def stats_measures(order: Sequence[str] = BROKER_ORDER) -> list:
    """The five aggregate expressions of the device statistics."""
    ordering = F.struct(*[F.col(c) for c in order])
    return [
        F.coalesce(F.min_by("product_key", F.when(F.col("product_key") != "", ordering)),
                   F.lit("")).alias("product_key"),
        F.coalesce(F.min_by("event_ms", F.when(F.col("event_ms") != 0, ordering)),
                   F.lit(0).cast("bigint")).alias("first_event_ms"),
        F.max(epoch_ms("arrival_ts")).alias("last_arrival_ms"),
        F.count(F.lit(1)).alias("msg_count"),
        F.sum("payload_bytes").cast("bigint").alias("traffic_bytes"),
    ]


def device_stats(events: DataFrame, size="10 minutes", offset=0,
                 order: Sequence[str] = BROKER_ORDER,
                 dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """Per window, device and type: the five measures (see module docstring).

    ``events`` should hold one row per record.  When it may hold exact
    copies, ``dedupe_on`` names the record identity and copies are dropped
    with a distinct, whose map-side partial aggregation collapses even a
    record replayed very many times before anything is shuffled.  The
    measures then aggregate map-side too, so a busy device's long window
    reaches the final shuffle as one partial row per task.
    """
    size_ms = parse_duration_ms(size)
    keys = ["_ws", "device_id", "data_type"]
    staged = with_window(events, size_ms, parse_duration_ms(offset))
    if dedupe_on:
        missing = [c for c in dedupe_on if c not in staged.columns]
        if missing:
            raise ValueError(f"record identity columns missing: {missing}")
        staged = staged.distinct()
    agg = staged.groupBy(*keys).agg(*stats_measures(order))
    return agg.select(
        ts_from_ms("_ws").alias("window_start"),
        ts_from_ms(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        *STATS_COLUMNS[2:],
    )


def product_counts(events: DataFrame, seconds: int = 300) -> DataFrame:
    """Messages per product per tumbling window of ``seconds``.

    Each event counts for its own product, so a device that changes product
    counts under each.  Map-side partial aggregation absorbs the skew of a
    small number of products.
    """
    size_ms = int(seconds) * 1000
    agg = (with_window(events, size_ms)
           .groupBy("_ws", "product_key")
           .agg(F.count(F.lit(1)).alias("event_count")))
    return agg.select(
        ts_from_ms("_ws").alias("window_start"),
        ts_from_ms(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        "product_key", "event_count",
    )


def sliding_device_rates(events: DataFrame, size="1 hour", slide="10 minutes") -> DataFrame:
    """Messages and bytes per device over windows of ``size`` every ``slide``.

    Each event belongs to every window ``[s, s + size)`` holding it, where
    ``s`` is an epoch multiple of ``slide``.  Events are first reduced per
    device and grain, the greatest common divisor of size and slide, so that
    every grain lies wholly inside or outside each window.  Each reduced row
    is then expanded into the at most ``ceil(size / slide)`` windows holding
    it: the expansion multiplies reduced rows, never raw events.
    """
    size_ms, slide_ms = parse_duration_ms(size), parse_duration_ms(slide)
    grain = math.gcd(size_ms, slide_ms)
    copies = -(-size_ms // slide_ms)
    per_grain = (with_window(events, grain)
                 .groupBy("device_id", "_ws")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("payload_bytes").alias("b")))
    latest_start = F.col("_ws") - F.pmod(F.col("_ws"), F.lit(slide_ms))
    expanded = (per_grain
                .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                .withColumn("_start", latest_start - F.col("_k") * F.lit(slide_ms))
                .filter(F.col("_start") + F.lit(size_ms) >= F.col("_ws") + F.lit(grain)))
    out = (expanded.groupBy("_start", "device_id")
           .agg(F.sum("n").alias("msg_count"), F.sum("b").cast("bigint").alias("traffic_bytes")))
    return out.select(
        ts_from_ms("_start").alias("window_start"),
        ts_from_ms(F.col("_start") + F.lit(size_ms)).alias("window_end"),
        "device_id", "msg_count", "traffic_bytes",
    )


# Sizes of the maintained statistics in minutes, with the offset of their window edges from the epoch.
WINDOW_SIZES = {10: 0, 480: 0, 720: 240, 1440: 960}

PARTIAL_SCHEMA = ("start_ms bigint, device_id string, data_type string, "
                  "first_product struct<arrival_ts:timestamp,topic:string,part_no:int,msg_offset:bigint,product_key:string>, "
                  "first_event struct<arrival_ts:timestamp,topic:string,part_no:int,msg_offset:bigint,event_ms:bigint>, "
                  "last_arrival_ms bigint, msg_count bigint, traffic_bytes bigint")


def partial_stats(events: DataFrame) -> DataFrame:
    """Ten-minute statistics that can be added up, whatever order the events come in.

    The first product and the first device time keep the broker position of
    their event, so the first ones of several parts, or of a longer window, are
    the least.
    """
    first = lambda value, present: F.min(F.when(present, F.struct(*BROKER_ORDER, value)))
    return (events.groupBy(window_start_ms(epoch_ms("arrival_ts"), 600_000).alias("start_ms"), "device_id", "data_type").agg(
        first("product_key", F.col("product_key") != "").alias("first_product"),
        first("event_ms", F.col("event_ms") != 0).alias("first_event"),
        F.max(epoch_ms("arrival_ts")).alias("last_arrival_ms"),
        F.count(F.lit(1)).alias("msg_count"),
        F.sum("payload_bytes").cast("bigint").alias("traffic_bytes")))


def _sized(partials: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Each partial once for every size, with the start of its window of that size."""
    sizes = F.array(*[F.struct(F.lit(size).alias("minutes"), F.lit(offset).alias("offset")) for size, offset in sizes.items()])
    start = F.col("start_ms") - F.pmod(F.col("start_ms") - F.col("_size.offset") * F.lit(60_000), F.col("_size.minutes") * F.lit(60_000))
    return (partials.withColumn("_size", F.explode(sizes)).withColumn("_start", start)
            .withColumn("size_minutes", F.col("_size.minutes")).drop("_size"))


def rolled_up(partials: DataFrame, sizes: dict[int, int] = WINDOW_SIZES, earlier: DataFrame | None = None) -> DataFrame:
    """The device statistics of all ``sizes`` from ten-minute partials, in one pass.

    ``earlier`` partials count where they share a window with one of ``partials``.
    Partials are shuffled once by device and type, before each is repeated for
    every size: a device has few of them, one for each ten minutes and part.
    """
    key = ["_start", "device_id", "data_type", "size_minutes"]
    sized = _sized(partials.repartition("device_id", "data_type"), sizes)
    if earlier is not None:
        sized = sized.unionByName(_sized(earlier, sizes).join(_sized(partials, sizes).select(*key).distinct(), key, "left_semi"))
    merged = sized.groupBy(*key).agg(*[f(c).alias(c) for c, f in (
        ("first_product", F.min), ("first_event", F.min), ("last_arrival_ms", F.max), ("msg_count", F.sum), ("traffic_bytes", F.sum))])
    return merged.select(
        "size_minutes", ts_from_ms("_start").alias("window_start"),
        ts_from_ms(F.col("_start") + F.col("size_minutes") * F.lit(60_000)).alias("window_end"), "device_id", "data_type",
        F.coalesce("first_product.product_key", F.lit("")).alias("product_key"),
        F.coalesce("first_event.event_ms", F.lit(0).cast("bigint")).alias("first_event_ms"),
        "last_arrival_ms", "msg_count", "traffic_bytes")
