"""Key-value records of the live store and parsing of store dumps.

Records are ``key STRING, fields MAP<STRING,STRING>, expires_at TIMESTAMP``.
Keys join their parts with ':' without escaping, as the store's readers
expect.  All hash values are text; numbers are written in base 10.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import epoch_ms, parse_strict_long, ts_from_ms
from devpulse.operators.views import latest_per_key

LATEST_PREFIX = "10min"
RUNNING_PREFIX = "dayNow"
ONLINE_PREFIX = "Online"


def _text(c: str):
    return F.col(c).cast("string")


def _expiry(ts_col: str, seconds: int):
    return ts_from_ms(epoch_ms(ts_col) + F.lit(int(seconds) * 1000))


def latest_records(snapshot: DataFrame, ttl_seconds: int = 600, as_log: bool = False) -> DataFrame:
    """Latest ten-minute statistics as '10min:{product}:{device}:{type}' hashes.

    With ``as_log`` every row becomes a write, stamped ``written_at``
    (its window_end), instead of one record per key.
    """
    rows = snapshot.select(
        F.concat_ws(":", F.lit(LATEST_PREFIX), "product_key", "device_id", "data_type").alias("key"),
        F.create_map(
            F.lit("devId"), F.col("device_id"),
            F.lit("productKey"), F.col("product_key"),
            F.lit("dataType"), F.col("data_type"),
            F.lit("startETime"), _text("first_event_ms"),
            F.lit("processTime"), _text("last_arrival_ms"),
            F.lit("count"), _text("msg_count"),
        ).alias("fields"),
        _expiry("window_end", ttl_seconds).alias("expires_at"),
        "window_end",
    )
    if as_log:
        return rows.withColumnRenamed("window_end", "written_at")
    # keys joined without escaping can collide; the later write wins
    return latest_per_key(rows, ["key"], F.col("window_end")).select("key", "fields", "expires_at")


def running_records(running_now: DataFrame, expiry_seconds: int = 86_400,
                    as_log: bool = False) -> DataFrame:
    """Running totals as 'dayNow:{product}:{device}' hashes (``as_log`` as above)."""
    rows = running_now.select(
        F.concat_ws(":", F.lit(RUNNING_PREFIX), "product_key", "device_id").alias("key"),
        F.create_map(
            F.lit("devId"), F.col("device_id"),
            F.lit("processTime"), _text("last_arrival_ms"),
            F.lit("count"), _text("total"),
        ).alias("fields"),
        _expiry("window_end", expiry_seconds).alias("expires_at"),
        F.struct("window_end", "last_arrival_ms").alias("_order"),
    )
    if as_log:
        return rows.select("key", "fields", "expires_at", F.col("_order.window_end").alias("written_at"))
    return latest_per_key(rows, ["key"], F.col("_order")).select("key", "fields", "expires_at")


def online_records(online: DataFrame, ttl_seconds: int = 600, as_log: bool = False) -> DataFrame:
    """Product liveness as 'Online:{product}' hashes; a null name is left out."""
    fields = F.map_filter(
        F.create_map(
            F.lit("productKey"), F.col("product_key"),
            F.lit("event count"), _text("event_count"),
            F.lit("product name"), F.col("product_name"),
            F.lit("lastUpdate"), epoch_ms("last_update").cast("string"),
        ),
        lambda k, v: v.isNotNull(),
    )
    extra = [F.col("last_update").alias("written_at")] if as_log else []
    return online.select(
        F.concat(F.lit(ONLINE_PREFIX + ":"), F.col("product_key")).alias("key"),
        fields.alias("fields"),
        _expiry("last_update", ttl_seconds).alias("expires_at"),
        *extra,
    )


def parse_dump(dump: DataFrame) -> DataFrame:
    """Typed rows of a key-value store dump.

    kind is the text before the first ':' (the whole key without one);
    product_key the next part; device_id the part after it (null for
    Online); data_type the rest after the third ':' for 10min.  count comes
    from 'count' (or 'event count' for Online) when it is a strict integer.
    expires_at is the dump instant plus the remaining TTL, null for -1.
    """
    parts = F.split("key", ":")
    kind = F.get(parts, 0)
    count_text = F.when(kind == ONLINE_PREFIX, F.col("fields")["event count"]) \
                  .when(kind.isin(LATEST_PREFIX, RUNNING_PREFIX), F.col("fields")["count"])
    return dump.select(
        "key",
        kind.alias("kind"),
        F.get(parts, 1).alias("product_key"),
        F.when(kind == ONLINE_PREFIX, F.lit(None).cast("string"))
         .otherwise(F.get(parts, 2)).alias("device_id"),
        F.when(kind == LATEST_PREFIX, F.get(F.split("key", ":", 4), 3)).alias("data_type"),
        parse_strict_long(count_text).alias("count"),
        F.when(F.col("ttl_seconds") == -1, F.lit(None).cast("timestamp"))
         .otherwise(ts_from_ms(epoch_ms("dumped_at") + F.col("ttl_seconds") * 1000))
         .alias("expires_at"),
    )


def running_seeds(dump: DataFrame) -> DataFrame:
    """Stored running totals of a dump: one row per live 'dayNow' key.

    The total is the strict-integer count, else 0.  It holds until the key
    expires, or for good where it has no expiry (null).
    """
    parts = F.split("key", ":", 3)
    ttl = F.col("ttl_seconds")
    seeds = dump.filter((F.get(parts, 0) == RUNNING_PREFIX) & ((ttl == -1) | (ttl > 0)) & (F.size(parts) == 3))
    return seeds.select(
        F.get(parts, 1).alias("product_key"),
        F.get(parts, 2).alias("device_id"),
        F.coalesce(parse_strict_long(F.col("fields")["count"]), F.lit(0).cast("bigint")).alias("seed_total"),
        parse_strict_long(F.col("fields")["processTime"]).alias("seed_process_ms"),
        dump_expiry().alias("seed_expires_at"),
    )


def dump_expiry() -> Column:
    """When a dumped key expires: the dump instant plus the seconds it had left, null for never."""
    return F.when(F.col("ttl_seconds") != -1, F.timestamp_micros(F.unix_micros("dumped_at") + F.col("ttl_seconds") * 1_000_000))


def restored_store(dump: DataFrame, written: DataFrame) -> DataFrame:
    """The store after ``written`` (one record for each key) has replaced records of the dump."""
    dumped = dump.select("key", "fields", dump_expiry().alias("expires_at"))
    return dumped.join(written.select("key"), "key", "left_anti").unionByName(written)


def reconcile_dump(dump: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare a store dump with records rebuilt for the dump instant, key by key.

    ``dump`` is a raw dump (key, fields, ttl_seconds, dumped_at); ``rebuilt``
    holds records (key, fields, expires_at).  Counts come from 'count' or,
    for Online keys, 'event count'.  status is 'match', 'count_differs',
    'expiry_differs', 'only_dumped' or 'only_rebuilt'.
    """
    parsed = parse_dump(dump).select("key", "kind", F.col("count").alias("dumped_count"),
                                     F.col("expires_at").alias("dumped_expires_at"))
    kind = F.get(F.split("key", ":"), 0)
    text = F.when(kind == ONLINE_PREFIX, F.col("fields")["event count"]).otherwise(F.col("fields")["count"])
    fresh = rebuilt.select("key", parse_strict_long(text).alias("rebuilt_count"),
                           F.col("expires_at").alias("rebuilt_expires_at"))
    both = parsed.join(fresh, "key", "full_outer")
    status = (F.when(F.col("rebuilt_expires_at").isNull() & F.col("rebuilt_count").isNull(), "only_dumped")
              .when(F.col("dumped_expires_at").isNull() & F.col("dumped_count").isNull()
                    & F.col("kind").isNull(), "only_rebuilt")
              .when(~F.col("dumped_count").eqNullSafe(F.col("rebuilt_count")), "count_differs")
              .when(~F.col("dumped_expires_at").eqNullSafe(F.col("rebuilt_expires_at")), "expiry_differs")
              .otherwise("match"))
    return both.select("key", F.coalesce("kind", kind).alias("kind"), "dumped_count", "rebuilt_count",
                       "dumped_expires_at", "rebuilt_expires_at", status.alias("status"))
