"""Inputs shared by the jobs: decoded broker records and landed events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators.ingest import EVENT_FIELDS, archive_events, to_events
from devpulse.sources.payloads import decode_messages, distinct_records, one_copy_per_record, read_payloads
from devpulse.sources.tables import read_table
from devpulse.sources.wire import WIRE_FIELDS


def payloads_between(spark: SparkSession, folder: str, after_ms: int | None = None,
                     until_ms: int | None = None, before_ms: int | None = None) -> DataFrame:
    """Broker records with ``after < arrival <= until`` and ``arrival < before`` (each optional).

    The bounds are literal predicates on the stored column, so they reach the
    Parquet scan and skip row groups before anything is decoded.
    """
    df = read_payloads(spark, folder)
    if after_ms is not None:
        df = df.filter(F.col("arrival_ts") > F.timestamp_millis(F.lit(after_ms)))
    if until_ms is not None:
        df = df.filter(F.col("arrival_ts") <= F.timestamp_millis(F.lit(until_ms)))
    if before_ms is not None:
        df = df.filter(F.col("arrival_ts") < F.timestamp_millis(F.lit(before_ms)))
    return df


def decoded(spark: SparkSession, folder: str, fields: Sequence[str]) -> DataFrame:
    """Each distinct broker record with the few wire fields a job needs."""
    return distinct_records(decode_messages(read_payloads(spark, folder), fields))


def decoded_whole(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct broker record with all wire fields; copies go before their long bodies are decoded."""
    return decode_messages(one_copy_per_record(read_payloads(spark, folder)), WIRE_FIELDS)


def events(spark: SparkSession, folder: str, **arrival_bounds) -> DataFrame:
    """The landed events: one row per valid distinct broker record."""
    return distinct_records(replayed_events(spark, folder, **arrival_bounds))


def replayed_events(spark: SparkSession, folder: str, **arrival_bounds) -> DataFrame:
    """Valid broker records as events, exact replays of a record included.

    For operators that de-duplicate inside their own shuffle.  Optional
    arrival bounds as in :func:`payloads_between`.
    """
    return to_events(decode_messages(payloads_between(spark, folder, **arrival_bounds), EVENT_FIELDS))


def archived_events(spark: SparkSession, folder: str) -> DataFrame:
    return archive_events(read_table(spark, folder, "message_archive"))


def latest_arrival(df: DataFrame, column: str = "arrival_ts") -> int | None:
    """The greatest arrival time of a table in epoch milliseconds, as a driver-side scalar.

    Returned as a number so that no local time zone of the Python process
    is involved.
    """
    return df.agg(F.max(F.unix_millis(column))).first()[0]
