"""Notices of products that go online or offline, sent as time passes them.

A product is online for a while after each window with messages.  When that time
ends, its offline notice is due whether or not the product is ever heard again.
Notices follow the window tables, so a late record can still change the past: a
notice that no longer holds is withdrawn by a newer row without a state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import epoch_ms
from devpulse.operators import catalog as catalog_ops
from devpulse.operators import views
from devpulse.sinks import files
from devpulse.streaming import tables
from devpulse.streaming.landing import batch_folder

NOTICE_KEY = ("product_key", "notice_at")
NOTICE_SCHEMA = "product_key string, notice_at timestamp, state string, product_name string, number bigint"


def _progress(spark: SparkSession, root: str) -> tuple[int, int]:
    """The number of the last sending, and the instant in epoch milliseconds up to which it sent."""
    last = files.read_latest(spark, f"{root}/noticed")
    return last.first() if last is not None else (-1, 0)


def notice_log(spark: SparkSession, root: str) -> DataFrame:
    """Every notice and withdrawal sent so far, with the ``number`` of its sending."""
    files.make_folder(spark, f"{root}/notices")
    log = spark.read.schema(NOTICE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/notices")
    return log.filter(F.col("number") <= _progress(spark, root)[0])  # a sending that was cut short is done again


def sent(spark: SparkSession, root: str) -> DataFrame:
    """The notices that stand."""
    newest = views.latest_per_key(notice_log(spark, root), list(NOTICE_KEY), F.col("number"))
    return newest.filter("state is not null").select(*NOTICE_KEY, "state", "product_name")


def send(spark: SparkSession, root: str, catalog: DataFrame, until_ms: int, ttl_seconds: int = 600) -> None:
    """Send what is due by ``until_ms`` and was not sent, and withdraw what no longer holds.

    The sending is noted after its rows are written, so a repeated one overwrites its own folder.
    One without news is not noted, and the next takes its number.
    """
    number, before = _progress(spark, root)
    number, until_ms = number + 1, max(before, until_ms)
    due = views.state_changes(tables.product_counts(spark, root), ttl_seconds).filter(epoch_ms("notice_at") <= until_ms)
    stands = sent(spark, root).select(*NOTICE_KEY, F.col("state").alias("_sent"))
    news = due.join(stands, list(NOTICE_KEY), "full_outer").filter(~F.col("state").eqNullSafe(F.col("_sent"))).drop("_sent")
    rows = catalog_ops.with_product_names(news, catalog).withColumn("number", F.lit(number).cast("long"))
    folder = batch_folder(f"{root}/notices", number)
    rows.select(*NOTICE_KEY, "state", "product_name", "number").write.mode("overwrite").parquet(folder)
    if not spark.read.schema(NOTICE_SCHEMA).parquet(folder).isEmpty():
        files.write_version(spark.createDataFrame([(number, until_ms)], "number long, until_ms long"), f"{root}/noticed")


def upcoming(spark: SparkSession, root: str, catalog: DataFrame, ttl_seconds: int = 600) -> DataFrame:
    """The notices that will follow those sent if no further record comes in."""
    changes = views.state_changes(tables.product_counts(spark, root), ttl_seconds)
    later = changes.filter(epoch_ms("notice_at") > _progress(spark, root)[1])
    return catalog_ops.with_product_names(later, catalog).select(*NOTICE_KEY, "state", "product_name")
