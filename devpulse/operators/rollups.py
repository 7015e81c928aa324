"""Product and day rollups over events, at UTC+8 calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import local_date_of_ts, local_hour_of_ts


def daily_product_traffic(events: DataFrame, zone_hours: int = 8) -> DataFrame:
    """Messages, bytes and exact distinct devices per local day and product."""
    return (events.groupBy(local_date_of_ts("arrival_ts", zone_hours).alias("local_date"), "product_key")
            .agg(F.count(F.lit(1)).alias("msg_count"),
                 F.sum("payload_bytes").cast("bigint").alias("traffic_bytes"),
                 F.countDistinct("device_id").alias("devices")))


def type_rollup(events: DataFrame, zone_hours: int = 8) -> DataFrame:
    """Totals per day by product and type, with product and day subtotals.

    level 2 is (product, type), level 1 (product) and level 0 the day; the
    null of a subtotal is distinct from an empty product or type.
    """
    by = ["local_date", "product_key", "data_type"]
    per_type = (events.withColumn("local_date", local_date_of_ts("arrival_ts", zone_hours)).groupBy(*by)
                .agg(F.count(F.lit(1)).alias("n"), F.sum("payload_bytes").alias("bytes")))
    # subtotals come from the few totals per type, not from the events
    return (per_type.groupingSets([by, by[:2], by[:1]], *by)
            .agg((F.lit(2) - F.grouping("product_key") - F.grouping("data_type")).cast("int").alias("level"),
                 F.sum("n").alias("msg_count"), F.sum("bytes").cast("bigint").alias("traffic_bytes")))


def hourly_profile(events: DataFrame, zone_hours: int = 8) -> DataFrame:
    """Share of each product's messages in each local hour of the day."""
    counts = (events.groupBy("product_key", local_hour_of_ts("arrival_ts", zone_hours).alias("local_hour"))
              .agg(F.count(F.lit(1)).alias("msg_count")))
    total = F.sum("msg_count").over(Window.partitionBy("product_key"))
    return counts.withColumn("share", F.col("msg_count") / total)


def top_devices(events: DataFrame, k: int = 10, zone_hours: int = 8) -> DataFrame:
    """The ``k`` devices with the most bytes per local day, ties by device id.

    The rank filter lets Spark limit each group before the shuffle, so only
    ``k`` rows per day and map task move to the final ranking.
    """
    per_device = (events.groupBy(local_date_of_ts("arrival_ts", zone_hours).alias("local_date"),
                                 "device_id")
                  .agg(F.sum("payload_bytes").cast("bigint").alias("traffic_bytes"),
                       F.count(F.lit(1)).alias("msg_count")))
    w = Window.partitionBy("local_date").orderBy(F.desc("traffic_bytes"), F.asc("device_id"))
    ranked = per_device.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("local_date", "rank", "device_id", "traffic_bytes", "msg_count")
