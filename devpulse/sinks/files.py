"""Parquet table writers that are safe to replay.

``append_new`` adds rows that are new or have changed, reading the affected
partitions only, so re-running a job over the same input adds nothing, and
``read_newest`` returns the latest row of each key.  ``write_version`` publishes a whole table as a new
version folder; Spark's commit protocol makes each version appear complete
or not at all, and readers take the newest committed version.
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.session import checkpoint_root


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Make an empty folder, so that a stream can wait for its first file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def append_new(df: DataFrame, path: str, key: Sequence[str], partition_by: str) -> None:
    """Append the rows of ``df`` that the table at ``path`` does not hold yet.

    The table has one folder for each ``partition_by`` and only ever grows.  A
    row whose key is stored with other values, such as a count that has grown
    since, is appended with its write time; :func:`read_newest` then returns
    it in place of the older one.
    """
    spark, new = df.sparkSession, df
    if path_exists(spark, path):
        checkpoint_root(spark)
        df = df.checkpoint()  # read twice: for the months and for the rows
        parts = [r[0] for r in df.select(partition_by).distinct().collect()]  # months
        newest = read_newest(spark, path, df.schema, key, partition_by, parts)
        same = reduce(Column.__and__, [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in df.columns])
        new = df.alias("n").join(newest.alias("o"), same, "left_anti")
    new.withColumn("written_at", F.current_timestamp()).write.mode("append").partitionBy(partition_by).parquet(path)


def read_newest(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], partition_by: str,
                parts: Sequence | None = None) -> DataFrame:
    """The newest row of each key in a table of :func:`append_new`, from some or all of its partitions."""
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("written_at", T.TimestampType())])).parquet(path)
    if parts is not None:
        stored = stored.filter(F.col(partition_by).isin(parts))
    written = F.coalesce("written_at", F.timestamp_seconds(F.lit(0)))
    return (stored.groupBy(*{*key, partition_by}).agg(F.max_by(F.struct(*schema.names), written).alias("row"))
            .select("row.*"))


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root`` and return its folder."""
    path = f"{root.rstrip('/')}/version={time.time_ns()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows of the complete versions at ``root``, each of which was appended to the ones before."""
    folders = [f"{root.rstrip('/')}/{d}" for d in _list_dirs(spark, root) if d.startswith("version=")]
    whole = [f for f in folders if path_exists(spark, f"{f}/_SUCCESS")]
    return spark.read.schema(schema).parquet(*whole) if whole else spark.createDataFrame([], schema)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version of the table at ``root``."""
    versions = sorted((d for d in _list_dirs(spark, root) if d.startswith("version=")),
                      key=lambda d: int(d.split("=", 1)[1]), reverse=True)
    for v in versions:
        path = f"{root.rstrip('/')}/{v}"
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            return path
    return None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_version(spark, root)
    return spark.read.parquet(path) if path else None
