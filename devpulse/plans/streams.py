"""Streaming jobs over the stored broker payloads.

Each job works under a ``root`` folder with its checkpoints and tables, by
default a fresh one.  Given the root of an earlier run it goes on from there and
reads only what the payload table has gained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import epoch_ms, ts_from_ms, window_start_ms
from devpulse.operators.windows import STATS_COLUMNS
from devpulse.plans.common import latest_arrival
from devpulse.session import work_dir
from devpulse.sinks import kv_store
from devpulse.sources import broker
from devpulse.sources.payloads import read_payloads
from devpulse.sources.tables import read_table
from devpulse.streaming import app, landing, notices, tables
from devpulse.streaming.sources import table_stream

ONCE = {"availableNow": True}
HALF_DAY_MS = 12 * 3_600_000
HALF_DAY_OFFSET_MS = 4 * 3_600_000


def _land(spark: SparkSession, folder: str, root: str, strict: bool = False) -> str:
    """Land what is new in the payload table; returns the folder of the landed tables."""
    landed = f"{root}/landed"
    landing.start_landing(table_stream(spark, folder, "payloads"), landed, f"{root}/checkpoints/landing", strict, ONCE).awaitTermination()
    return landed


def land_events_stream(spark: SparkSession, folder: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Land the payloads as a stream; the event, quarantine and audit tables together."""
    return landing.landed_tables(spark, _land(spark, folder, root or work_dir(spark, "landing"), strict))


def landing_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each partition's records against the landed tables: ``unlanded`` is 0 when none got lost or landed twice."""
    landed = _land(spark, folder, root or work_dir(spark, "landing"))
    return broker.landing_audit(read_payloads(spark, folder), landing.landed_events(spark, landed), landing.quarantined(spark, landed))


def quarantine_replay_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land quarantined messages whose only fault is an unusable device time, so that they count after all."""
    return landing.replay_quarantine(spark, _land(spark, folder, root or work_dir(spark, "landing")))


def _follow(spark: SparkSession, folder: str, root: str, seconds: int = 300) -> None:
    tables.start_tables(spark, _land(spark, folder, root), root, f"{root}/checkpoints/tables", ONCE, seconds).awaitTermination()


def statistics_rollup_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Device statistics for ten minutes, eight hours, half days and local days in one maintained table.

    Later runs count only new records and write anew only the windows they fall in.
    """
    root = root or work_dir(spark, "statistics")
    _follow(spark, folder, root)
    return tables.statistics(spark, root).drop("revision")


def stream_ten_minute_stats(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ten-minute device statistics computed as a checkpointed stream."""
    return statistics_rollup_job(spark, folder, root).filter("size_minutes = 10").select(*STATS_COLUMNS)


def product_notices_job(spark: SparkSession, folder: str, root: str | None = None, seconds: int = 300, ttl: int = 600) -> DataFrame:
    """When each product went online and, as its liveness record expired, offline.

    Notices up to the slowest broker partition are sent and kept.  Those after it
    are returned as if no record followed, and sent by a later run if they hold.
    """
    root, catalog = root or work_dir(spark, "notices"), read_table(spark, folder, "product_catalog")
    _follow(spark, folder, root, seconds)
    notices.send(spark, root, catalog, app.slowest_partition(spark, app.AppConfig(root)), ttl)
    return notices.sent(spark, root).unionByName(notices.upcoming(spark, root, catalog, ttl))


def _run_app(spark: SparkSession, folder: str, root: str | None) -> app.AppConfig:
    cfg = app.AppConfig(root=root or work_dir(spark, "telemetry-app"))
    app.run_replay(spark, table_stream(spark, folder, "payloads"), read_table(spark, folder, "product_catalog"), cfg)
    return cfg


def stream_running_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running totals over closed windows, each continuing the totals stored before it."""
    return app.running_counts(spark, _run_app(spark, folder, root)).drop("revision")


def telemetry_streaming_app(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run landing and the three branches; return every published key-value record."""
    return app.record_log(spark, _run_app(spark, folder, root)).select("key", "fields", "expires_at", "written_at")


def published_store_view(spark: SparkSession, folder: str, as_of=None, root: str | None = None) -> DataFrame:
    """The key-value store as the streaming application left it at ``as_of``.

    Runs the application over the payloads and rebuilds, from every record
    it published, what the store holds at ``as_of`` (default: the latest
    arrival).  It should equal the batch recent-activity and product-liveness
    jobs at the same instant.
    """
    log = app.record_log(spark, _run_app(spark, folder, root))
    if as_of is None:
        as_of = latest_arrival(read_table(spark, folder, "payloads"))
    return kv_store.store_view(log, as_of)


def application_days_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the application on its root once more, and count what its branches hold for each half-day.

    The messages of all three branches add up to the landed events of the half-day.
    """
    cfg = _run_app(spark, folder, root)
    half_day = lambda ts: window_start_ms(epoch_ms(ts), HALF_DAY_MS, HALF_DAY_OFFSET_MS).alias("_start")
    stats = tables.statistics(spark, cfg.root)
    branches = [
        (landing.landed_events(spark, cfg.path("landed")), "arrival_ts", F.lit(1), (None, "events")),
        (stats.filter("size_minutes = 10"), "window_start", F.col("msg_count"), ("recent_windows", "recent_messages")),
        (stats.filter("size_minutes = 720"), "window_start", F.col("msg_count"), ("history_windows", "history_messages")),
        (tables.product_counts(spark, cfg.root), "window_start", F.col("event_count"), ("product_windows", "product_messages")),
    ]
    days = None
    for rows, time, messages, (windows, total) in branches:
        counts = [F.count(F.lit(1)).alias(windows)] if windows else []
        counted = rows.groupBy(half_day(time)).agg(*counts, F.sum(messages).cast("bigint").alias(total))
        days = counted if days is None else days.join(counted, "_start", "left")
    return days.select(ts_from_ms("_start").alias("window_start"), ts_from_ms(F.col("_start") + HALF_DAY_MS).alias("window_end"),
                       "events", *[c for *_, names in branches[1:] for c in names])


