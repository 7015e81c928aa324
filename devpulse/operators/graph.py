"""Groups of devices that share SIM cards, directly or through others.

Each device is linked to the least device of every SIM it was seen with, so a
SIM shared by very many devices adds one link for each; the groups are the
connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.operators.components import connected_components
from devpulse.session import checkpoint_root


def device_groups(edges: DataFrame) -> DataFrame:
    """Per device of a component with two or more devices: group id and sizes."""
    checkpoint_root(edges.sparkSession)
    edges = edges.select("device", "sim").distinct().checkpoint()
    least = edges.groupBy("sim").agg(F.min("device").alias("least"))
    labels = connected_components(edges.join(least, "sim").select("device", "least")).toDF("device", "label")
    sims = (edges.join(labels, "device").select("label", "sim").distinct()
            .groupBy("label").agg(F.count(F.lit(1)).alias("sims")))
    devices = labels.groupBy("label").agg(F.count(F.lit(1)).alias("devices"))
    sized = labels.join(devices, "label").join(sims, "label")
    return sized.filter(F.col("devices") >= 2).select(
        F.col("device").alias("device_id"), F.col("label").alias("group_id"), "devices", "sims")
