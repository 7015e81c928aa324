"""Dated device history: rows, month routing and readers of the stored table.

History rows come from the half-day statistics: ``date`` is the UTC+8
calendar date of the last arrival, ``update`` the UTC+8 time of day of the
window end (the write time).  The stored table is partitioned by ``month``
(a DATE, the first of the month); readers filter on ``month`` as well as on
``date`` so that Spark prunes partitions.

Stored history may hold a batch inserted twice; readers that total counts
treat rows equal in all six columns as one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import local_date_of_ms, time_of_day_text

HISTORY_COLUMNS = ("devid", "productkey", "date", "count", "msgtype", "update")
HISTORY_KEY = ("devid", "msgtype", "date")
HISTORY_ROW_KEY = (*HISTORY_KEY, "update")  # one half-day each

# Months the history table accepts by default: [2019-11-01, 2020-07-01).
DEFAULT_FIRST_DAY = dt.date(2019, 11, 1)
DEFAULT_END_DAY = dt.date(2020, 7, 1)


def history_rows(stats: DataFrame, zone_hours: int = 8) -> DataFrame:
    """History rows of half-day statistics, dated in the local zone."""
    return stats.select(
        "window_start",
        F.col("device_id").alias("devid"),
        F.col("product_key").alias("productkey"),
        local_date_of_ms(F.col("last_arrival_ms"), zone_hours).alias("date"),
        F.col("msg_count").alias("count"),
        F.col("data_type").alias("msgtype"),
        time_of_day_text("window_end", zone_hours).alias("update"),
    )


def _as_date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def route_months(rows: DataFrame, start=DEFAULT_FIRST_DAY, end=DEFAULT_END_DAY) -> DataFrame:
    """Add ``month`` and ``accepted`` (start <= date < end; a None bound is open)."""
    start, end = _as_date(start), _as_date(end)
    ok = F.lit(True)
    if start is not None:
        ok = ok & (F.col("date") >= F.lit(start))
    if end is not None:
        ok = ok & (F.col("date") < F.lit(end))
    return rows.withColumn("month", F.trunc("date", "month")).withColumn("accepted", ok)


def split_routed(routed: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows; with ``strict`` a rejected row fails the job at once."""
    rejected = routed.filter(~F.col("accepted"))
    if strict:
        first = rejected.select("devid", "date").limit(1).collect()
        if first:
            raise ValueError(f"history date outside accepted months: {first[0].date} ({first[0].devid})")
    return routed.filter(F.col("accepted")), rejected


def monthly_rows(stats: DataFrame) -> DataFrame:
    """History rows for month tables: UTC date, no write time, 'yyMM' suffix."""
    day = local_date_of_ms(F.col("last_arrival_ms"), 0)
    return stats.select(
        "window_start",
        F.col("device_id").alias("devid"),
        F.col("product_key").alias("productkey"),
        F.col("data_type").alias("msgtype"),
        day.alias("date"),
        F.col("msg_count").alias("count"),
    ).withColumn("month", F.trunc("date", "month")) \
     .withColumn("suffix", F.date_format("month", "yyMM"))


def distinct_history(history: DataFrame) -> DataFrame:
    """Stored history with batches inserted twice counted once."""
    return history.select(*HISTORY_COLUMNS).distinct()


def daily_totals(history: DataFrame) -> DataFrame:
    """One total per device, message type and date over distinct stored rows."""
    return (distinct_history(history)
            .groupBy(*HISTORY_KEY)
            .agg(F.max("productkey").alias("productkey"),
                 F.sum("count").cast("bigint").alias("count"),
                 F.count(F.lit(1)).alias("rows")))


def month_totals(history: DataFrame, first_month=None, last_month=None) -> DataFrame:
    """Messages, distinct devices and rows per month and product.

    The month bounds become filters on ``date`` (row-group pruning) and, on a
    month-partitioned table, on ``month`` too: Spark prunes partitions only
    on the partition column itself.
    """
    df = history
    first_month, last_month = _as_date(first_month), _as_date(last_month)
    partitioned = "month" in history.columns
    if first_month is not None:
        start = first_month.replace(day=1)
        df = df.filter(F.col("date") >= F.lit(start))
        if partitioned:
            df = df.filter(F.col("month") >= F.lit(start))
    if last_month is not None:
        nxt = (last_month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        df = df.filter(F.col("date") < F.lit(nxt))
        if partitioned:
            df = df.filter(F.col("month") < F.lit(nxt))
    return (distinct_history(df)
            .withColumn("month", F.trunc("date", "month"))
            .groupBy("month", "productkey")
            .agg(F.sum("count").cast("bigint").alias("msg_count"),
                 F.countDistinct("devid").alias("devices"),
                 F.count(F.lit(1)).alias("rows")))


def reconcile(stored_totals: DataFrame, rebuilt_rows: DataFrame) -> DataFrame:
    """Stored against rebuilt totals per device, type and date, on dates both cover.

    Each side keeps the keys whose date the other side has (a semi-join
    against its distinct dates, which adaptive execution broadcasts once it
    has measured them), then the two meet in a full outer join.
    """
    rebuilt = (rebuilt_rows.groupBy(*HISTORY_KEY)
               .agg(F.sum("count").cast("bigint").alias("rebuilt_count")))
    stored = stored_totals.select(*HISTORY_KEY, F.col("count").alias("stored_count"))
    stored_on_common = stored.join(rebuilt.select("date").distinct(), "date", "left_semi")
    rebuilt_on_common = rebuilt.join(stored.select("date").distinct(), "date", "left_semi")
    both = stored_on_common.join(rebuilt_on_common, list(HISTORY_KEY), "full_outer")
    return both.select(
        *HISTORY_KEY,
        F.coalesce("stored_count", F.lit(0).cast("bigint")).alias("stored_count"),
        F.coalesce("rebuilt_count", F.lit(0).cast("bigint")).alias("rebuilt_count"),
    ).withColumn("diff", F.col("rebuilt_count") - F.col("stored_count"))


def gaps(history: DataFrame) -> DataFrame:
    """Days without any stored row between a device's first and last stored day."""
    days = history.select("devid", "date").distinct()
    spans = days.groupBy("devid").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    inner = (spans.filter(F.datediff("_last", "_first") >= 2)
             .select("devid", F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1)))
                     .alias("missing_date")))
    return inner.join(days.withColumnRenamed("date", "missing_date"),
                      ["devid", "missing_date"], "left_anti")


def upsert(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new daily history into stored daily totals, one row per device, type and date.

    A key present in the new rows takes the sum of their counts, replacing
    anything stored; a key only stored stays as it is.
    Running the merge again with the same new rows gives the same table.
    """
    fresh = (new_rows.groupBy(*HISTORY_KEY)
             .agg(F.sum("count").cast("bigint").alias("count"),
                  F.max("productkey").alias("productkey")))
    kept = (stored.select(*HISTORY_KEY, "productkey", "count")
            .join(fresh.select(*HISTORY_KEY), list(HISTORY_KEY), "left_anti"))
    return fresh.select(*HISTORY_KEY, "productkey", "count").unionByName(kept)
