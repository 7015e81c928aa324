"""Broker payloads: reading, identity and decoding into wire fields.

A broker record is identified by ``(topic, part_no, msg_offset)``; a replay
of the same record is an exact copy and counts once.  Decoding is a narrow
``mapInArrow`` step, so it runs where the data is read and never shuffles
the binary values.  De-duplication runs after decoding and projection, so the
shuffle it needs carries only the columns a job uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.session import ship_package, work_dir
from devpulse.sources.tables import read_table
from devpulse.sources.wire import WIRE_FIELDS, decode_batches

RECORD_ID = ("topic", "part_no", "msg_offset")
BROKER_COLUMNS = ("topic", "part_no", "msg_offset", "arrival_ts")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records landed as a Parquet table (a replay of the topic)."""
    return read_table(spark, folder, "payloads")


def distinct_records(df: DataFrame, id_columns: Sequence[str] = RECORD_ID) -> DataFrame:
    """Keep one copy of each broker record.

    Copies of a record are equal in every column (decoding is
    deterministic), so a distinct over all columns keeps exactly one.  It
    plans as a hash aggregation with no buffers, cheaper than keeping the
    first value of each column per identity.  ``id_columns`` must be among
    the columns: without them distinct rows of different records could merge.
    """
    missing = [c for c in id_columns if c not in df.columns]
    if missing:
        raise ValueError(f"record identity columns missing: {missing}")
    return df.distinct()


def one_copy_per_record(payloads: DataFrame) -> DataFrame:
    """Rows of a stored payload table with one copy of each broker record, chosen without reading values.

    For each repeated identity the copy at the least (file, row) position
    stays.  Those positions are written as a table of their own, so the join
    that drops the other copies is planned from its true size: as a rule it is
    a broadcast, and then no payload value leaves the task that reads it.
    """
    spark = payloads.sparkSession
    rows = payloads.select(*RECORD_ID, F.struct("_metadata.file_path", "_metadata.row_index").alias("_at"))
    repeated = payloads.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    folder = work_dir(spark, "repeated-records")
    (rows.join(repeated, list(RECORD_ID), "left_semi").groupBy(*RECORD_ID).agg(F.min("_at").alias("_keep"))
     .write.parquet(folder))
    located = payloads.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_at"))
    return (located.join(spark.read.parquet(folder), list(RECORD_ID), "left")
            .filter("_keep IS NULL OR _keep = _at").select(*payloads.columns))


def decode_messages(payloads: DataFrame, fields: Sequence[str] = WIRE_FIELDS,
                    keep: Sequence[str] = BROKER_COLUMNS) -> DataFrame:
    """Decode the ``value`` column into the named wire fields.

    Output: ``keep`` columns, ``null_value`` (the value was null),
    ``payload_bytes`` (byte length of the value, 0 when null), ``decoded``
    (false when the value is null or malformed) and one string column per
    requested field, null for every field of an undecodable value.  Only the
    requested fields are materialised.
    """
    for f in fields:
        if f not in WIRE_FIELDS:
            raise ValueError(f"unknown wire field: {f}")
    ship_package(payloads.sparkSession)
    keep = list(keep) + ["null_value"]
    src = payloads.select(*[c for c in keep if c != "null_value"],
                          F.col("value").isNull().alias("null_value"), "value")
    by_name = {f.name: f for f in src.schema.fields}
    schema = T.StructType(
        [by_name[c] for c in keep]
        + [T.StructField("payload_bytes", T.LongType(), False),
           T.StructField("decoded", T.BooleanType(), False)]
        + [T.StructField(f, T.StringType(), True) for f in fields]
    )
    return src.mapInArrow(partial(decode_batches, keep=keep, wanted=list(fields)), schema)
