"""The telemetry application: one broker source, three branches.

1. Landing puts each broker record into the event or the quarantine table.
2. The window tables follow the landed events.
3. Publishing sends every window that has closed to its sinks:

   * recent activity – the '10min' record of each ten-minute window and the
     'dayNow' record of the running totals over them;
   * device history – half-day statistics dated at UTC+8, appended to the table
     of their month (and to a JDBC table when one is configured), rejected
     months kept aside;
   * product liveness – product window counts with catalog names, as 'Online'
     records.

A window closes when every broker partition has passed it, or when the input is
idle.  Records that come in later still count: the windows they fall in are
published again, and the running totals after them.  One root thus takes data
day after day, with the same result as a single run over all of it.

Key-value records go to a store client when one is given, and to a record log
from which :func:`devpulse.sinks.kv_store.store_view` rebuilds the store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions.columns import DAY_MS, epoch_ms
from devpulse.operators import catalog as catalog_ops
from devpulse.operators import history, kv, views
from devpulse.sinks import files, jdbc, kv_store
from devpulse.streaming import notices, tables
from devpulse.streaming.landing import batch_folder, start_landing

RUNNING_SCHEMA = ("window_start timestamp, window_end timestamp, product_key string, device_id string, data_type string, "
                  "last_arrival_ms bigint, msg_count bigint, total bigint, revision bigint")
RUNNING_KEY = ("window_start", "device_id", "data_type")


@dataclass
class AppConfig:
    root: str
    product_seconds: int = 300
    online_ttl: int = 600
    latest_ttl: int = 600
    running_expiry: int = 86_400
    history_start: object = history.DEFAULT_FIRST_DAY
    history_end: object = history.DEFAULT_END_DAY
    jdbc_url: str | None = None
    jdbc_table: str = "stat_history"
    jdbc_properties: dict | None = None
    kv_client_factory: object = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def running_counts(spark: SparkSession, cfg: AppConfig) -> DataFrame:
    """The newest running total of each published ten-minute window, with its ``revision``."""
    files.make_folder(spark, cfg.path("running"))
    stored = spark.read.schema(RUNNING_SCHEMA).option("recursiveFileLookup", "true").parquet(cfg.path("running"))
    return tables.newest(stored, RUNNING_KEY)


def _totals(spark: SparkSession, cfg: AppConfig, closed: DataFrame, changed: DataFrame, number: int) -> DataFrame:
    """Running totals of the changed windows' devices, from each device's first changed window on.

    They continue the totals stored before that window, if anything was published yet.
    """
    if not number:
        return views.running_counts_legacy(closed)
    since = changed.groupBy("device_id").agg(F.min("window_start").alias("_since"))
    again = closed.join(since, "device_id").filter(F.col("window_start") >= F.col("_since"))
    earlier = running_counts(spark, cfg).filter(F.col("revision") < number).join(since, "device_id").filter(F.col("window_start") < F.col("_since"))
    seeds = views.latest_per_key(earlier, ["product_key", "device_id"], F.struct(*views.LEGACY_ORDER)).select(
        "product_key", "device_id", F.col("total").alias("seed_total"),
        F.timestamp_millis(epoch_ms("window_end") + DAY_MS).alias("seed_expires_at"))
    return views.resumed_running_counts(again, seeds)


def _send(log_records: DataFrame, cfg: AppConfig, number: int, family: str) -> None:
    """Keep records with their write instant in the log, and write the last one of each key to the store."""
    path = f"kv_log/{family}"
    kv_store.write_to_log(log_records, cfg.path(path), number)
    if cfg.kv_client_factory is not None:
        log = log_records.sparkSession.read.parquet(cfg.path(f"{path}/*"))
        touched = log.join(log_records.select("key").distinct(), "key", "left_semi")
        kv_store.write_to_store(kv_store.last_writes(touched), cfg.kv_client_factory)


def _append_history(half_days: DataFrame, cfg: AppConfig, number: int) -> None:
    routed = history.route_months(history.history_rows(half_days), cfg.history_start, cfg.history_end)
    accepted, rejected = history.split_routed(routed)
    rejected.write.mode("overwrite").parquet(batch_folder(cfg.path("history_rejects"), number))
    rows = accepted.select(*history.HISTORY_COLUMNS, "month")
    files.append_new(rows, cfg.path("history"), ["devid", "msgtype", "date", "update"], "month")
    if cfg.jdbc_url:
        jdbc.append_growth(rows.drop("month"), history.HISTORY_ROW_KEY, "count", cfg.jdbc_url, cfg.jdbc_table, cfg.jdbc_properties)


def slowest_partition(spark: SparkSession, cfg: AppConfig) -> int:
    """The instant, in epoch milliseconds, up to which every broker partition seen so far was read."""
    reached = tables.progress(spark, cfg.root).groupBy("topic", "part_no").agg(F.max("reached").alias("reached"))
    return reached.agg(F.min(epoch_ms("reached"))).first()[0] or 0


def publish(spark: SparkSession, cfg: AppConfig, catalog: DataFrame, until_ms: int | None = None) -> int:
    """Publish what has closed by ``until_ms`` (without it, every window) and was not published as it now is.

    Returns the number of this publication.  It is noted after all writes, so one
    that was cut short is done again from the same state.
    """
    last = files.read_latest(spark, cfg.path("published"))
    number, before, revision = last.first() if last is not None else (-1, 0, -1)
    newest, reached = tables.progress(spark, cfg.root).agg(F.max("revision"), F.max(epoch_ms("reached"))).first()
    if newest is None or (until_ms is None and newest == revision):
        return number
    number, end = number + 1, epoch_ms("window_end")
    bound = max(before, (reached or 0) if until_ms is None else until_ms)
    closed = lambda table: table.filter((F.col("revision") <= newest) & (F.lit(until_ms is None) | (end <= bound)))
    new = lambda table: table.filter((F.col("revision") > revision) | (end > before))

    stats = closed(tables.statistics(spark, cfg.root))
    ten_minutes = stats.filter("size_minutes = 10")
    changed = new(ten_minutes)
    _send(kv.latest_records(changed, cfg.latest_ttl, as_log=True), cfg, number, "latest")
    running = batch_folder(cfg.path("running"), number)
    (_totals(spark, cfg, ten_minutes, changed, number).withColumns({"revision": F.lit(number).cast("long"), "ends_window": views.ends_window()})
     .write.mode("overwrite").parquet(running))
    totals = spark.read.schema(f"{RUNNING_SCHEMA}, ends_window boolean").parquet(running).filter("ends_window")
    _send(kv.running_records(totals, cfg.running_expiry, as_log=True), cfg, number, "running")
    _append_history(new(stats.filter("size_minutes = 720")), cfg, number)
    products = catalog_ops.with_product_names(new(closed(tables.product_counts(spark, cfg.root))), catalog)
    _send(kv.online_records(products.withColumnRenamed("window_end", "last_update"), cfg.online_ttl, as_log=True), cfg, number, "online")
    files.write_version(spark.createDataFrame([(number, bound, newest)], "number long, until_ms long, revision long"), cfg.path("published"))
    return number


def run_replay(spark: SparkSession, payloads: DataFrame, catalog: DataFrame, cfg: AppConfig) -> None:
    """Process all input that has come since the last run, then publish every window: the input is idle."""
    once = {"availableNow": True}
    start_landing(payloads, cfg.path("landed"), cfg.path("checkpoints/landing"), trigger=once).awaitTermination()
    tables.start_tables(spark, cfg.path("landed"), cfg.root, cfg.path("checkpoints/tables"), once, cfg.product_seconds).awaitTermination()
    publish(spark, cfg, catalog)


def start_live(spark: SparkSession, payloads: DataFrame, catalog: DataFrame, cfg: AppConfig, every: str = "60 seconds") -> dict[str, StreamingQuery]:
    """Start all stages continuously, publishing ``every`` so often.

    While records come in, windows close as the slowest partition passes them;
    after a turn without new records the clock closes them.  Notices of products
    that went online or offline are sent by the same clock.
    """
    seen = {"revision": None}

    def publish_closed(tick: DataFrame, _: int) -> None:
        revision = tables.progress(spark, cfg.root).agg(F.max("revision")).first()[0]
        now = tick.agg(F.max(epoch_ms("timestamp"))).first()[0] or 0
        until_ms = now if revision == seen["revision"] else slowest_partition(spark, cfg)
        publish(spark, cfg, catalog, until_ms)
        notices.send(spark, cfg.root, catalog, until_ms, cfg.online_ttl)
        seen["revision"] = revision

    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    trigger = {"processingTime": every}
    return {
        "landing": start_landing(payloads, cfg.path("landed"), cfg.path("checkpoints/landing"), trigger=trigger),
        "tables": tables.start_tables(spark, cfg.path("landed"), cfg.root, cfg.path("checkpoints/tables"), trigger, cfg.product_seconds),
        "publishing": clock.writeStream.foreachBatch(publish_closed).option("checkpointLocation", cfg.path("checkpoints/publishing"))
        .trigger(**trigger).start(),
    }


def record_log(spark: SparkSession, cfg: AppConfig) -> DataFrame:
    """Every key-value record the application has published, with its write instant."""
    return spark.read.parquet(cfg.path("kv_log/*/*"))
