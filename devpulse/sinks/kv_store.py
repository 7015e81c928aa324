"""Publishing key-value records.

A record is ``key, fields (map), expires_at``.  Each write sets the whole
hash and its absolute expiry, so writing a record twice leaves the store as
writing it once: replayed micro-batches are harmless.

``write_to_store`` pushes partitions to a live store through a client made
on the executor by ``client_factory`` (any object with ``delete(key)``,
``hset(key, mapping)``, ``pexpireat(key, ms)`` and, optionally, ``pipeline()``).
``write_to_log`` keeps the records of each micro-batch as a Parquet table
folder instead, from which :func:`store_view` rebuilds what the store holds
at any instant.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import epoch_ms
from devpulse.operators.views import latest_per_key, to_epoch_ms
from devpulse.session import ship_package


def _push_partition(rows, client_factory: Callable, batch_size: int):
    client = client_factory()
    pipe = client.pipeline() if hasattr(client, "pipeline") else client
    pending = 0
    for r in rows:
        pipe.delete(r["key"])  # a field that the record no longer has must go
        pipe.hset(r["key"], mapping=dict(r["fields"]))
        if r["expires_ms"] is not None:  # else the key stays for good
            pipe.pexpireat(r["key"], r["expires_ms"])
        pending += 1
        if pipe is not client and pending >= batch_size:
            pipe.execute()
            pending = 0
    if pipe is not client and pending:
        pipe.execute()
    if hasattr(client, "close"):
        client.close()


def write_to_store(records: DataFrame, client_factory: Callable, batch_size: int = 1000) -> None:
    """Write records to a live key-value store, one pipelined client per partition."""
    ship_package(records.sparkSession)
    rows = records.select("key", "fields", epoch_ms("expires_at").alias("expires_ms"))
    rows.foreachPartition(lambda it: _push_partition(it, client_factory, batch_size))


def write_to_log(records: DataFrame, path: str, batch_id: int) -> None:
    """Keep the records of one micro-batch; a replay replaces the same folder."""
    (records.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").parquet(f"{path}/batch-{batch_id:012d}"))


def last_writes(log: DataFrame) -> DataFrame:
    """The last record of each key in a log: of the latest instant, and as the latest batch wrote it."""
    order = F.struct("written_at", "batch_id")
    return latest_per_key(log.select("key", "fields", "expires_at", "written_at", "batch_id"), ["key"], order).select("key", "fields", "expires_at")


def store_view(log: DataFrame, as_of) -> DataFrame:
    """What the store holds at ``as_of``: per key the last write, if not expired.

    ``log`` is one of :func:`write_to_log`, whose records carry ``written_at``
    (the write instant).
    """
    now = to_epoch_ms(as_of)
    written = log.filter(epoch_ms("written_at") <= F.lit(now))
    return last_writes(written).filter(epoch_ms("expires_at") > F.lit(now))
