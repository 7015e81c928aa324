"""Approximate answers with bounded memory for very large inputs.

* distinct devices: HyperLogLog++ (``approx_count_distinct``).
* payload size quantiles: Greenwald-Khanna (``percentile_approx``).
* heavy devices: Misra-Gries summaries built per partition on executors,
  merged with a small aggregation; every summary holds at most ``k``
  counters, whatever the input size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.functions.columns import local_date_of_ts
from devpulse.session import checkpoint_root, ship_package


def distinct_devices(events: DataFrame, rsd: float = 0.01, zone_hours: int = 8) -> DataFrame:
    """Estimated distinct devices per local day and product (HLL++)."""
    return (events.groupBy(local_date_of_ts("arrival_ts", zone_hours).alias("local_date"), "product_key")
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices_estimate")))


def size_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of message size per type."""
    q = F.percentile_approx("payload_bytes", [0.5, 0.9, 0.99], accuracy)
    return (events.groupBy("data_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("data_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


SUMMARY_SCHEMA = T.StructType([T.StructField("item", T.StringType(), True),
                               T.StructField("count", T.LongType(), False),
                               T.StructField("is_total", T.BooleanType(), False)])


def _shrink(items: np.ndarray, counts: np.ndarray, k: int):
    """Misra-Gries reduction: subtract the (k+1)-th largest count, keep positives."""
    if counts.shape[0] <= k:
        return items, counts
    cut = np.partition(counts, counts.shape[0] - k - 1)[counts.shape[0] - k - 1]
    keep = counts > cut
    return items[keep], counts[keep] - cut


def misra_gries_partition(batches: Iterator[pa.RecordBatch], column: str, k: int):
    """``mapInArrow`` body: one Misra-Gries summary of at most k counters per partition.

    Also emits the partition's row count as a total row.
    """
    items = np.array([], dtype=object)
    counts = np.array([], dtype=np.int64)
    total = 0
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        total += len(values)
        vc = pc.value_counts(values)
        b_items = vc.field("values").to_numpy(zero_copy_only=False)
        b_counts = vc.field("counts").to_numpy().astype(np.int64)
        merged: dict = dict(zip(items.tolist(), counts.tolist()))
        for it, c in zip(b_items.tolist(), b_counts.tolist()):
            merged[it] = merged.get(it, 0) + c
        items = np.array(list(merged.keys()), dtype=object)
        counts = np.array(list(merged.values()), dtype=np.int64)
        items, counts = _shrink(items, counts, k)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(items) + [None], pa.string()),
         pa.array(list(counts) + [total], pa.int64()),
         pa.array([False] * len(items) + [True], pa.bool_())],
        schema=pa.schema([("item", pa.string()), ("count", pa.int64(), False),
                          ("is_total", pa.bool_(), False)]))


def heavy_hitters(events: DataFrame, column: str = "device_id", share: float = 0.01,
                  k: int = 399) -> DataFrame:
    """Items holding at least ``share`` of all rows, from mergeable Misra-Gries summaries.

    Each estimate undercounts by at most N / (k + 1).  Reported are items
    whose estimate reaches ``share * N - N / (k + 1)``: every item at
    ``share`` or above appears, and nothing below ``share - N / (k + 1)``.
    """
    from functools import partial

    ship_package(events.sparkSession)
    checkpoint_root(events.sparkSession)
    summaries = events.select(column).mapInArrow(
        partial(misra_gries_partition, column=column, k=k), SUMMARY_SCHEMA)
    # one pass over the events; the merged summaries are small and stored once
    merged = (summaries.groupBy("is_total", "item").agg(F.sum("count").alias("count"))
              .checkpoint(eager=True))
    n = merged.filter("is_total").agg(F.sum("count")).first()[0] or 0
    counters = merged.filter(~F.col("is_total"))
    top = (counters.orderBy(F.desc("count")).limit(k + 1)
           .agg(F.min("count"), F.count(F.lit(1))).first())
    cut = top[0] if top[1] == k + 1 else 0
    threshold = share * n - n / (k + 1)
    est = counters.withColumn("est_count", (F.col("count") - F.lit(cut)).cast("bigint"))
    out = est.filter((F.col("est_count") > 0) & (F.col("est_count") >= F.lit(threshold)))
    result = out.select(F.col("item").alias(column), "est_count",
                        (F.col("est_count") / F.lit(float(n) if n else 1.0)).alias("share"))
    return result
