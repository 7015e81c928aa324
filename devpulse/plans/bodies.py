"""Jobs over the JSON bodies of archived messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse.operators import json_body
from devpulse.sources.tables import read_table


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    json_body.apply_parse_conf(spark)
    return read_table(spark, folder, "message_archive").select("seq", "body")


def body_json_record(spark: SparkSession, folder: str) -> DataFrame:
    """Archived bodies expanded into typed columns, with the kind of each body."""
    return json_body.body_record(_archive(spark, folder))


def body_json_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading object in the archived bodies."""
    return json_body.body_readings(_archive(spark, folder))


def body_json_map(spark: SparkSession, folder: str) -> DataFrame:
    """Archived bodies as maps of their top-level members."""
    return json_body.body_members(_archive(spark, folder))
