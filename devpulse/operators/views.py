"""Views the live store holds: latest windows, running totals, liveness.

The store overwrites a key on every write and expires it after a TTL, so
"what the store holds at instant ``as_of``" is, per key, the latest row
written at or before ``as_of`` whose TTL has not run out.  A row counts as
written at its ``window_end``.  These views compute that directly from the
window statistics with aggregations and window functions.

Per-device window functions run over ten-minute statistics, not raw
events: a device has at most one row per window and type, so even the
busiest device's partition stays bounded by the time span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms, local_date_of_ts, ts_from_ms

LEGACY_ORDER = ("window_start", "last_arrival_ms", "data_type")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_epoch_ms(instant) -> int:
    """Epoch milliseconds of a datetime (naive means UTC), ISO text or number."""
    if isinstance(instant, (int, float)):
        return int(instant)
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if isinstance(instant, dt.datetime):
        if instant.tzinfo is None:
            instant = instant.replace(tzinfo=dt.timezone.utc)
        return (instant - _EPOCH) // dt.timedelta(milliseconds=1)
    raise TypeError(f"not an instant: {instant!r}")


def visible(df: DataFrame, as_of, ttl_seconds: int, written: str = "window_end") -> DataFrame:
    """Rows written at or before ``as_of`` whose TTL still runs at ``as_of``."""
    now = F.lit(to_epoch_ms(as_of))
    w = epoch_ms(written)
    return df.filter((w <= now) & (now < w + F.lit(int(ttl_seconds) * 1000)))


def latest_per_key(df: DataFrame, keys, order: Column) -> DataFrame:
    """The row with the greatest ``order`` per key, as one aggregation."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def latest_stats(stats: DataFrame, as_of, ttl_seconds: int = 600) -> DataFrame:
    """Latest visible ten-minute statistic per product, device and type."""
    snap = latest_per_key(visible(stats, as_of, ttl_seconds),
                          ["product_key", "device_id", "data_type"], F.col("window_end"))
    return snap.select("product_key", "device_id", "data_type", "window_start", "window_end",
                       "first_event_ms", "last_arrival_ms", "msg_count")


def _in_reset_slot(last_arrival_ms: Column, zone_hours: int) -> Column:
    """Hour 0 or 12 and minute below 10, read in the given zone."""
    local = last_arrival_ms + F.lit(zone_hours * HOUR_MS)
    hour = F.pmod(F.floor(local / F.lit(HOUR_MS)), F.lit(24))
    minute = F.pmod(F.floor(local / F.lit(MINUTE_MS)), F.lit(60))
    return (F.pmod(hour, F.lit(12)) == 0) & (minute < 10)


def legacy_segments(stats: DataFrame, zone_hours: int = 0, expiry_ms: int = DAY_MS) -> DataFrame:
    """Running totals with their segment bookkeeping.

    Per (product, device) in (window_start, last_arrival_ms, data_type)
    order, a segment starts at the first row, at a row in a reset slot and
    at a row whose window_end is at least ``expiry_ms`` after the previous
    row's.  ``total`` is the running sum of ``msg_count`` in the segment.
    Adds ``_seg`` (segment number from 1) and ``_reset`` (row in a reset slot).
    """
    key = ["product_key", "device_id"]
    w = Window.partitionBy(*key).orderBy(*LEGACY_ORDER)
    prev_end = F.lag(epoch_ms("window_end")).over(w)
    reset = _in_reset_slot(F.col("last_arrival_ms"), zone_hours)
    starts = (prev_end.isNull() | reset
              | (epoch_ms("window_end") - prev_end >= F.lit(expiry_ms)))
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = stats.withColumns({"_reset": reset, "_start": starts.cast("int"), "_sum": F.sum("msg_count").over(so_far)})
    # what was counted before the segment is taken off, as sums by segment would need another sort
    before = F.last(F.when(F.col("_start") == 1, F.col("_sum") - F.col("msg_count")), ignorenulls=True).over(so_far)
    return (flagged.withColumns({"_seg": F.sum("_start").over(so_far), "total": F.col("_sum") - before})
            .drop("_start", "_sum"))


def running_counts_legacy(stats: DataFrame, zone_hours: int = 0) -> DataFrame:
    """Running message total per product and device across types.

    The total restarts with a row's own count in the first ten minutes of
    each twelve-hour half (read in ``zone_hours``), and is forgotten after
    24 idle hours.
    """
    return legacy_segments(stats, zone_hours).select(
        "window_start", "window_end", "product_key", "device_id", "data_type",
        "last_arrival_ms", "msg_count", "total")


def ends_window() -> Column:
    """True for the last running total of a product and device in its window; needs no sort after that of the totals."""
    following = F.lead("window_start").over(Window.partitionBy("product_key", "device_id").orderBy(*LEGACY_ORDER))
    return following.isNull() | (following != F.col("window_start"))


def running_counts_daily(stats: DataFrame, zone_hours: int = 8) -> DataFrame:
    """Cumulative count per product, device and local calendar day, across types.

    A RANGE frame on window_start counts every type of the same window.
    """
    day = local_date_of_ts("window_start", zone_hours)
    w = (Window.partitionBy("product_key", "device_id", "local_date")
         .orderBy(epoch_ms("window_start"))
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (stats.withColumn("local_date", day)
            .withColumn("total", F.sum("msg_count").over(w))
            .select("window_start", "product_key", "device_id", "data_type", "local_date",
                    "msg_count", "total"))


def running_at(running: DataFrame, as_of, expiry_seconds: int = 86_400) -> DataFrame:
    """Per (product, device) the running total the store holds at ``as_of``."""
    now = to_epoch_ms(as_of)
    written = running.filter(epoch_ms("window_end") <= F.lit(now))
    order = F.struct(*[F.col(c) for c in LEGACY_ORDER])
    last = latest_per_key(written, ["product_key", "device_id"], order)
    return last.filter(F.lit(now) < epoch_ms("window_end") + F.lit(expiry_seconds * 1000))


def online_products(named_counts: DataFrame, as_of, ttl_seconds: int = 600) -> DataFrame:
    """Products whose latest window record is still visible at ``as_of``."""
    latest = latest_per_key(visible(named_counts, as_of, ttl_seconds),
                            ["product_key"], F.col("window_end"))
    return latest.select("product_key", "product_name", "event_count",
                         F.col("window_end").alias("last_update"))


def offline_periods(counts: DataFrame, ttl_seconds: int = 600) -> DataFrame:
    """Gaps in which a product had no visible liveness record.

    Each window row keeps its product online for ``ttl_seconds`` after its
    window_end.  Products have one row per window, so a partition per
    product is bounded by the number of windows in the span.
    """
    ttl_ms = int(ttl_seconds) * 1000
    per_end = counts.select("product_key", epoch_ms("window_end").alias("_end")).distinct()
    w = Window.partitionBy("product_key").orderBy("_end")
    prev = per_end.withColumn("_prev", F.lag("_end").over(w))
    gaps = prev.filter(F.col("_end") > F.col("_prev") + F.lit(ttl_ms))
    return gaps.select(
        "product_key",
        ts_from_ms(F.col("_prev") + F.lit(ttl_ms)).alias("offline_from"),
        ts_from_ms("_end").alias("offline_to"),
        ((F.col("_end") - F.col("_prev") - F.lit(ttl_ms)) / 1000).cast("bigint").alias("offline_seconds"),
    )


def state_changes(counts: DataFrame, ttl_seconds: int = 600) -> DataFrame:
    """When each product went ``online`` and ``offline``, if no row follows the last one.

    As :func:`offline_periods`, each window row keeps its product online for
    ``ttl_seconds`` after its window_end.
    """
    ttl_ms = int(ttl_seconds) * 1000
    ends = counts.select("product_key", epoch_ms("window_end").alias("_end")).distinct()
    w = Window.partitionBy("product_key").orderBy("_end")
    around = ends.withColumns({"_prev": F.lag("_end").over(w), "_next": F.lead("_end").over(w)})
    change = lambda holds, at, state: F.when(holds, F.struct(ts_from_ms(at).alias("notice_at"), F.lit(state).alias("state")))
    online = F.col("_prev").isNull() | (F.col("_end") > F.col("_prev") + ttl_ms)
    offline = F.col("_next").isNull() | (F.col("_next") > F.col("_end") + ttl_ms)
    changes = F.array_compact(F.array(change(online, F.col("_end"), "online"), change(offline, F.col("_end") + ttl_ms, "offline")))
    return around.select("product_key", F.inline(changes))


def silent_devices(events: DataFrame, as_of, silence_seconds: int = 86_400) -> DataFrame:
    """Devices last heard at least ``silence_seconds`` before ``as_of``."""
    now = to_epoch_ms(as_of)
    last = (events.filter(epoch_ms("arrival_ts") <= F.lit(now))
            .groupBy("device_id").agg(F.max("arrival_ts").alias("last_arrival")))
    return (last.filter(epoch_ms("last_arrival") <= F.lit(now - int(silence_seconds) * 1000))
            .select("device_id", "last_arrival",
                    F.floor((F.lit(now) - epoch_ms("last_arrival")) / 1000).cast("bigint")
                    .alias("silent_seconds")))


def resumed_running_counts(stats: DataFrame, seeds: DataFrame, zone_hours: int = 0) -> DataFrame:
    """Running totals over ``stats`` that continue the stored totals of ``seeds``.

    As :func:`running_counts_legacy`, but the total before the first row of a
    (product, device) is the seed's, if that row's window ends before the seed
    expires (never, where ``seed_expires_at`` is null).
    """
    key = ["product_key", "device_id"]
    in_order = Window.partitionBy(*key).orderBy(*LEGACY_ORDER)
    segments = (legacy_segments(stats, zone_hours)
                .withColumns({"_first_end": F.first("window_end").over(in_order), "_first_reset": F.first("_reset").over(in_order)}))
    held = (F.col("_seg") == 1) & ~F.col("_first_reset") & (F.col("seed_expires_at").isNull() | (F.col("_first_end") < F.col("seed_expires_at")))
    seeded = segments.join(seeds.select(*key, "seed_total", "seed_expires_at"), key, "left")
    total = F.col("total") + F.when(held, F.coalesce("seed_total", F.lit(0))).otherwise(0)
    return seeded.select("window_start", "window_end", *key, "data_type", "last_arrival_ms", "msg_count", total.alias("total"))


def final_running_totals(running: DataFrame, seeds: DataFrame) -> DataFrame:
    """One row per (product, device) with a seed or a window: the last total and when it was written."""
    key = ["product_key", "device_id"]
    last = latest_per_key(running, key, F.struct(*LEGACY_ORDER)).withColumn("_counted", F.lit(True))
    pick = lambda new, old: F.when(F.col("_counted"), F.col(new)).otherwise(F.col(old))
    return last.join(seeds, key, "full_outer").select(
        *key, pick("total", "seed_total").alias("total"), pick("last_arrival_ms", "seed_process_ms").alias("last_write_ms"))
