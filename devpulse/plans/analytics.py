"""Analytics jobs over landed events and decoded broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import activity, assignments, catalog, graph, insights, rollups, sketches
from devpulse.plans.common import decoded, events
from devpulse.session import work_dir
from devpulse.sinks import files
from devpulse.sources import broker
from devpulse.sources.payloads import read_payloads
from devpulse.sources.tables import read_table


def device_sessions(spark: SparkSession, folder: str, gap="30 minutes") -> DataFrame:
    """Sessions of device activity separated by silences of at least ``gap``."""
    return activity.sessions(events(spark, folder), gap)


def late_device_messages(spark: SparkSession, folder: str, threshold="1 hour") -> DataFrame:
    """Events whose device time lies more than ``threshold`` behind arrival."""
    return activity.late_messages(events(spark, folder), threshold)


def device_clock_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device statistics of clock lag behind arrival."""
    return activity.clock_lag(events(spark, folder))


def device_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last arrival, volume and last product of each device."""
    return activity.first_last_seen(events(spark, folder))


def product_switch_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices reporting more than one product, with the switch time."""
    return activity.product_switches(events(spark, folder))


def device_assignment_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Which product and SIM card each device had, and from when to when, as a dimension table.

    Each run writes the table under ``root`` anew as a whole, with periods closed
    that were still open; readers see the last complete one.
    """
    records = decoded(spark, folder, ("deviceId", "productKey", "simNum")).filter(F.col("decoded") & (F.col("deviceId") != ""))
    periods = assignments.assignment_periods(records.withColumnsRenamed({"deviceId": "device_id", "productKey": "product_key", "simNum": "sim_num"}))
    return spark.read.schema(periods.schema).parquet(files.write_version(periods, root or work_dir(spark, "device-assignments")))


def device_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the devices first heard on a day still send on later days."""
    return activity.cohorts(events(spark, folder))


def sim_monthly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and bytes sent over each SIM card per calendar month at UTC+8, rejected messages included."""
    return activity.sim_traffic(decoded(spark, folder, ("deviceId", "simNum")).filter("decoded"))


def window_close_status(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten-minute windows each consumer group has read completely, and how many partitions hold up the others."""
    return broker.window_progress(events(spark, folder), read_table(spark, folder, "consumer_offsets"))


def device_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each message type in each device's events."""
    return activity.type_mix(events(spark, folder))


def unknown_product_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic under product keys missing from the catalog."""
    return catalog.unknown_products(events(spark, folder), read_table(spark, folder, "product_catalog"))


def catalog_products_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog products that sent no message."""
    return catalog.unseen_products(events(spark, folder), read_table(spark, folder, "product_catalog"))


def last_known_position(spark: SparkSession, folder: str) -> DataFrame:
    """Latest usable reported position of each device."""
    fields = ("deviceId", "longitude", "latitude", "curMapType")
    return activity.last_positions(decoded(spark, folder, fields))


def alarm_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms per device, alarm code and UTC+8 day."""
    return activity.alarms(decoded(spark, folder, ("deviceId", "alarm")))


def online_flag_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the reported online flag per device."""
    recs = decoded(spark, folder, ("deviceId", "onLine")).filter(F.col("decoded"))
    return activity.flag_transitions(recs)


def product_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, bytes and distinct devices per product and UTC+8 day."""
    return rollups.daily_product_traffic(events(spark, folder))


def message_type_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals by product and type with product and day subtotals."""
    return rollups.type_rollup(events(spark, folder))


def hourly_product_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each product's messages per UTC+8 hour of day."""
    return rollups.hourly_profile(events(spark, folder))


def top_devices_by_traffic(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The devices sending the most bytes per UTC+8 day."""
    return rollups.top_devices(events(spark, folder), k)


def distinct_devices_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per product and UTC+8 day."""
    return sketches.distinct_devices(events(spark, folder))


def payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message size per type."""
    return sketches.size_quantiles(events(spark, folder))


def heavy_devices_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Devices sending at least one percent of all messages, with bounded memory."""
    return sketches.heavy_hitters(events(spark, folder), "device_id", 0.01)


def sim_device_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Devices linked transitively by shared SIM numbers."""
    recs = decoded(spark, folder, ("deviceId", "simNum"))
    edges = (recs.filter(F.col("decoded") & F.col("deviceId").isNotNull() & (F.col("deviceId") != "")
                         & F.col("simNum").isNotNull() & (F.col("simNum") != ""))
             .select(F.col("deviceId").alias("device"), F.col("simNum").alias("sim")))
    return graph.device_groups(edges)


def message_rate_anomalies(spark: SparkSession, folder: str, threshold: float = 4.0) -> DataFrame:
    """Device hours whose message count departs from the device's usual rate at that hour."""
    return insights.rate_anomalies(events(spark, folder), threshold)


def traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day messages and bytes per product from the daily history (linear trend)."""
    return insights.traffic_forecast(events(spark, folder), read_table(spark, folder, "stat_history"),
                                     arrivals=read_payloads(spark, folder))


def device_activity_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Devices grouped by activity profile with k-means."""
    return insights.activity_clusters(events(spark, folder), k)


def silence_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each device is silent the next day, learned from past silences."""
    scores, _ = insights.silence_scores(events(spark, folder))
    return scores
