"""Jobs that publish and restore the live store: snapshots, totals, liveness.

Instants default to the end of the input: the greatest arrival time of the
broker records, that is, the store as it stands after the last message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import HOUR_MS, epoch_ms, window_start_ms
from devpulse.operators import catalog, kv, views, windows
from devpulse.plans.common import events, latest_arrival, payloads_between
from devpulse.session import checkpoint_root, work_dir
from devpulse.sinks import kv_store
from devpulse.sources import broker
from devpulse.sources.payloads import read_payloads
from devpulse.sources.tables import read_table


TEN_MINUTES_MS = 600_000


def _as_of(spark: SparkSession, folder: str, as_of):
    return as_of if as_of is not None else latest_arrival(read_payloads(spark, folder))


def _ten_minute(spark: SparkSession, folder: str, **arrival_bounds) -> DataFrame:
    return windows.device_stats(events(spark, folder, **arrival_bounds), "10 minutes")


def _recent_window_bounds(as_of, ttl: int, size_ms: int) -> dict:
    """Arrival bounds holding every window visible at ``as_of``.

    A window written at its end is visible while end <= as_of < end + ttl,
    so its events arrived in (as_of - ttl - size, as_of].  Windows only
    partly inside the bounds are never visible and are filtered out after
    aggregation, so the bounds only prune input.
    """
    now = views.to_epoch_ms(as_of)
    return {"after_ms": now - int(ttl) * 1000 - size_ms, "until_ms": now}


def _closed_by(as_of) -> dict:
    """Arrival bound holding every window closed by ``as_of``."""
    now = views.to_epoch_ms(as_of)
    return {"before_ms": now - now % TEN_MINUTES_MS}


def _named_counts(spark: SparkSession, folder: str, seconds: int, **arrival_bounds) -> DataFrame:
    counts = windows.product_counts(events(spark, folder, **arrival_bounds), seconds)
    return catalog.with_product_names(counts, read_table(spark, folder, "product_catalog"))


def _published(records: DataFrame, client_factory) -> DataFrame:
    """Write the records to a key-value store when a client for it is given, and return them."""
    if client_factory is None:
        return records
    checkpoint_root(records.sparkSession)
    records = records.checkpoint()
    kv_store.write_to_store(records, client_factory)
    return records


def latest_device_snapshot(spark: SparkSession, folder: str, as_of=None, ttl: int = 600) -> DataFrame:
    """Latest closed ten-minute statistics per product, device and type visible at as_of."""
    as_of = _as_of(spark, folder, as_of)
    stats = _ten_minute(spark, folder, **_recent_window_bounds(as_of, ttl, TEN_MINUTES_MS))
    return views.latest_stats(stats, as_of, ttl)


def running_counts_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per product and device with half-day resets and 24 h expiry."""
    return views.running_counts_legacy(_ten_minute(spark, folder))


def running_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative count per product, device and UTC+8 day across types."""
    return views.running_counts_daily(_ten_minute(spark, folder))


def online_products(spark: SparkSession, folder: str, as_of=None, seconds: int = 300,
                    ttl: int = 600) -> DataFrame:
    """Products heard from within the liveness period at as_of, with names."""
    as_of = _as_of(spark, folder, as_of)
    counts = _named_counts(spark, folder, seconds, **_recent_window_bounds(as_of, ttl, seconds * 1000))
    return views.online_products(counts, as_of, ttl)


def latest_kv_records(spark: SparkSession, folder: str, as_of=None, client_factory=None) -> DataFrame:
    """The latest-activity snapshot as expiring '10min:' hash records."""
    latest = latest_device_snapshot(spark, folder, _as_of(spark, folder, as_of), 600)
    return _published(kv.latest_records(latest, 600), client_factory)


def running_kv_records(spark: SparkSession, folder: str, as_of=None, client_factory=None) -> DataFrame:
    """Running totals as expiring 'dayNow:' hash records, as held at as_of."""
    as_of = _as_of(spark, folder, as_of)
    running = views.running_counts_legacy(_ten_minute(spark, folder, **_closed_by(as_of)))
    return _published(kv.running_records(views.running_at(running, as_of)), client_factory)


def online_kv_records(spark: SparkSession, folder: str, as_of=None, seconds: int = 300,
                      ttl: int = 600, client_factory=None) -> DataFrame:
    """Product liveness as expiring 'Online:' hash records, as held at as_of."""
    return _published(kv.online_records(online_products(spark, folder, as_of, seconds, ttl), ttl), client_factory)


def recent_activity_job(spark: SparkSession, folder: str, as_of=None, client_factory=None) -> DataFrame:
    """Latest ten-minute counts and running totals as the store holds them at as_of.

    Both record families come from one frame: the windows closed by as_of
    with their running-total segments.  The visibility filters sit above
    the per-device window, so both branches share its shuffle and the
    payloads are scanned and decoded once.
    """
    as_of = _as_of(spark, folder, as_of)
    stats = _ten_minute(spark, folder, **_closed_by(as_of))
    segmented = views.legacy_segments(stats)
    latest = kv.latest_records(views.latest_stats(segmented, as_of, 600), 600)
    running = kv.running_records(views.running_at(segmented.drop("_seg", "_reset"), as_of))
    return _published(latest.unionByName(running), client_factory)


def product_liveness_job(spark: SparkSession, folder: str, as_of=None, seconds: int = 300,
                         ttl: int = 600, client_factory=None) -> DataFrame:
    """Products that sent messages recently as expiring 'Online:' records."""
    return online_kv_records(spark, folder, as_of, seconds, ttl, client_factory)


def product_offline_periods(spark: SparkSession, folder: str, seconds: int = 300,
                            ttl: int = 600) -> DataFrame:
    """Periods without a visible liveness record between a product's first and last windows."""
    return views.offline_periods(windows.product_counts(events(spark, folder), seconds), ttl)


def silent_devices(spark: SparkSession, folder: str, as_of=None, silence: int = 86_400) -> DataFrame:
    """Devices silent for at least ``silence`` seconds before as_of.

    Only arrivals up to as_of matter, and that bound reaches the scan.
    """
    as_of = _as_of(spark, folder, as_of)
    evs = events(spark, folder, until_ms=views.to_epoch_ms(as_of))
    return views.silent_devices(evs, as_of, silence)


def kv_state_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of a key-value store dump, for resuming a stopped job."""
    return kv.parse_dump(read_table(spark, folder, "kv_state"))


def store_at(spark: SparkSession, events_df: DataFrame, folder: str, as_of, seconds: int = 300,
             ttl: int = 600) -> DataFrame:
    """Every record the store holds at ``as_of`` for the given events: latest
    ten-minute counts, running totals and product liveness."""
    stats = windows.device_stats(events_df, "10 minutes")
    latest = kv.latest_records(views.latest_stats(stats, as_of, ttl), ttl)
    running = kv.running_records(views.running_at(views.running_counts_legacy(stats), as_of))
    counts = catalog.with_product_names(windows.product_counts(events_df, seconds),
                                        read_table(spark, folder, "product_catalog"))
    online = kv.online_records(views.online_products(counts, as_of, ttl), ttl)
    return latest.unionByName(running).unionByName(online)


def store_dump_reconcile(spark: SparkSession, folder: str, group_id: str = "iot-stat") -> DataFrame:
    """A store dump against the store rebuilt from the records consumed before the stop.

    Consumed records are those below the group's committed offsets; the
    store is rebuilt at the dump instant and compared key by key.
    """
    dump = read_table(spark, folder, "kv_state")
    instant = dump.agg(F.max(F.unix_millis("dumped_at"))).first()[0]
    offsets = read_table(spark, folder, "consumer_offsets")
    consumed = broker.consumed_records(events(spark, folder, until_ms=views.to_epoch_ms(instant)),
                                       offsets, group_id)
    return kv.reconcile_dump(dump, store_at(spark, consumed, folder, instant))


def _unpublished(spark: SparkSession, folder: str, group_id: str, dumped_ms: int, size_ms: int, **arrival_bounds) -> DataFrame:
    """Events that no window published before the dump has counted.

    They are pending for the group, or were read but lie in a window that was still open.
    """
    still_open = window_start_ms(epoch_ms("arrival_ts"), size_ms) + F.lit(size_ms) > F.lit(dumped_ms)
    return broker.pending_records(events(spark, folder, **arrival_bounds), read_table(spark, folder, "consumer_offsets"),
                                  group_id, also=still_open)


def _dump_instant(dump: DataFrame) -> int:
    return latest_arrival(dump, "dumped_at") or 0


def restart_running_counts(spark: SparkSession, folder: str, group_id: str = "iot-stat") -> DataFrame:
    """Running totals resumed from the store dump, over all windows that were not published before it."""
    dump = read_table(spark, folder, "kv_state")
    stats = windows.device_stats(_unpublished(spark, folder, group_id, _dump_instant(dump), TEN_MINUTES_MS), "10 minutes")
    seeds = kv.running_seeds(dump)
    return views.final_running_totals(views.resumed_running_counts(stats, seeds), seeds)


def store_restart_job(spark: SparkSession, folder: str, as_of=None, group_id: str = "iot-stat", seconds: int = 300,
                      ttl: int = 600, client_factory=None, root: str | None = None) -> DataFrame:
    """The key-value store at ``as_of`` (by default an hour after the dump) when publishing goes on from a dump.

    The windows that were not published before the dump write their records
    over the dumped ones: latest counts, running totals that continue the stored
    ones, and product liveness.  A written record replaces the key's whole
    record, which does not come back when the new one expires.

    The records go to ``root``/store, and to a live store where a client for it
    is given.  Only then are the offsets up to ``as_of`` committed, in
    ``root``/consumer_offsets: a run that fails before is repeated from the same dump.
    """
    dump = read_table(spark, folder, "kv_state")
    dumped = _dump_instant(dump)
    now = dumped + HOUR_MS if as_of is None else views.to_epoch_ms(as_of)
    closed = epoch_ms("window_end") <= F.lit(now)
    stats = windows.device_stats(_unpublished(spark, folder, group_id, dumped, TEN_MINUTES_MS, before_ms=now), "10 minutes").filter(closed)
    counts = windows.product_counts(_unpublished(spark, folder, group_id, dumped, seconds * 1000, before_ms=now), seconds).filter(closed)
    named = catalog.with_product_names(counts, read_table(spark, folder, "product_catalog"))

    latest = views.latest_per_key(stats, ["product_key", "device_id", "data_type"], F.col("window_end"))
    running = views.latest_per_key(views.resumed_running_counts(stats, kv.running_seeds(dump)),
                                   ["product_key", "device_id"], F.struct(*views.LEGACY_ORDER))
    online = views.latest_per_key(named, ["product_key"], F.col("window_end")).withColumnRenamed("window_end", "last_update")
    written = kv.latest_records(latest, ttl).unionByName(kv.running_records(running)).unionByName(kv.online_records(online, ttl))

    root = root or work_dir(spark, "store-restart")
    store = kv.restored_store(dump, written).filter("expires_at IS NULL OR " + f"expires_at > timestamp_millis({now})")
    store.write.mode("overwrite").parquet(f"{root}/store")
    store = spark.read.schema(store.schema).parquet(f"{root}/store")
    if client_factory is not None:
        kv_store.write_to_store(store, client_factory)
    read = payloads_between(spark, folder, before_ms=now)
    broker.commit_rows(read, group_id, f"published at {now}").write.mode("overwrite").parquet(f"{root}/consumer_offsets")
    return store


# SQL (DuckDB dialect) stating the typed rows of a store dump.
STORE_DUMP_ROWS_SQL = r"""
SELECT key,
       split_part(key, ':', 1) AS kind,
       CASE WHEN len(string_split(key, ':')) >= 2 THEN string_split(key, ':')[2] END AS product_key,
       CASE WHEN split_part(key, ':', 1) = 'Online' THEN NULL
            WHEN len(string_split(key, ':')) >= 3 THEN string_split(key, ':')[3] END AS device_id,
       CASE WHEN split_part(key, ':', 1) = '10min' AND len(string_split(key, ':')) >= 4
            THEN array_to_string(string_split(key, ':')[4:], ':') END AS data_type,
       CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS count,
       CASE WHEN ttl_seconds = -1 THEN NULL
            ELSE make_timestamp(epoch_us(dumped_at) + ttl_seconds * 1000000) END AS expires_at
FROM (SELECT *, CASE WHEN split_part(key, ':', 1) = 'Online' THEN fields['event count']
                     WHEN split_part(key, ':', 1) IN ('10min', 'dayNow') THEN fields['count'] END AS c
      FROM kv_state)
"""
