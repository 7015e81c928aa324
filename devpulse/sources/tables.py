"""Reading the stored tables of a deployment from one folder of Parquet files.

Each table is ``{folder}/{name}.parquet``.  Readers return plain DataFrames,
so Catalyst prunes columns and pushes filters into the Parquet scan.  The
tables this library owns are read with their declared schema: no footer is
read to infer it, and a file with a different layout fails at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse.sources.wire import WIRE_FIELDS

_WIRE_COLUMNS = ", ".join(f"{f} string" for f in WIRE_FIELDS)

# Declared layouts of the tables this library reads.
TABLE_SCHEMAS: dict[str, str] = {
    "payloads": "topic string, part_no int, msg_offset bigint, arrival_ts timestamp, "
                "msg_key binary, value binary",
    "message_archive": f"seq bigint, arrival_ts timestamp, {_WIRE_COLUMNS}, payload_bytes bigint",
    "product_catalog": "product_key string, product_name string",
    "stat_history": "devid string, productkey string, date date, count int, msgtype string, "
                    "update string",
    "kv_state": "key string, fields map<string,string>, ttl_seconds bigint, dumped_at timestamp",
    "consumer_offsets": "group_id string, topic string, part_no int, committed_offset bigint, "
                        "commit_ts timestamp, metadata string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
