"""Product catalog lookups.

The catalog is a dimension table (display name per product key).  Spark
broadcasts it while its files are small and shuffles both sides otherwise.  Keys compare exactly: case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_product_names(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``product_name`` by exact product key; null when unknown."""
    names = catalog.select("product_key", "product_name")
    return counts.join(names, "product_key", "left")


def unknown_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product key missing from the catalog: messages, devices, first and last seen."""
    keys = catalog.select("product_key")
    unknown = events.join(keys, "product_key", "left_anti")
    return (unknown.groupBy("product_key")
            .agg(F.count(F.lit(1)).alias("msg_count"),
                 F.countDistinct("device_id").alias("devices"),
                 F.min("arrival_ts").alias("first_seen"),
                 F.max("arrival_ts").alias("last_seen")))


def unseen_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows whose product key never occurs in the events."""
    seen = events.select("product_key").distinct()
    return catalog.join(seen, "product_key", "left_anti").select("product_key", "product_name")
