"""Broker bookkeeping: committed offsets, pending records and lag.

Committed offsets are small (one row per consumer group, topic and
partition), so they are joined by broadcast once their size is checked.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import epoch_ms, ts_from_ms, window_start_ms

PARTITION_KEY = ("topic", "part_no")


def committed_offsets(offsets: DataFrame, group_id: str) -> DataFrame:
    """The committed offset of one consumer group per (topic, part_no).

    Repeated rows for the same group and partition are copies; one is kept.
    """
    return (offsets.filter(F.col("group_id") == F.lit(group_id))
            .groupBy(*PARTITION_KEY)
            .agg(F.max("committed_offset").alias("committed_offset")))


def pending_records(records: DataFrame, offsets: DataFrame, group_id: str = "iot-stat",
                    also: Column | None = None) -> DataFrame:
    """Records the group still has to process: offset at or above its commit.

    Partitions without a commit for the group are read from the start.
    ``also`` is a condition for further records, processed or not.
    """
    committed = committed_offsets(offsets, group_id)
    wanted = F.col("committed_offset").isNull() | (F.col("msg_offset") >= F.col("committed_offset"))
    joined = records.join(committed, list(PARTITION_KEY), "left")
    return joined.filter(wanted if also is None else wanted | also).drop("committed_offset")


def consumed_records(records: DataFrame, offsets: DataFrame, group_id: str = "iot-stat") -> DataFrame:
    """Records the group had processed: offset below its commit.

    Partitions without a commit for the group count as not consumed.
    """
    committed = committed_offsets(offsets, group_id)
    return (records.join(committed, list(PARTITION_KEY), "inner")
            .filter(F.col("msg_offset") < F.col("committed_offset"))
            .drop("committed_offset"))


def partition_extents(records: DataFrame) -> DataFrame:
    """Least and greatest offset of each broker partition present in the records."""
    return (records.groupBy(*PARTITION_KEY)
            .agg(F.min("msg_offset").alias("first_offset"),
                 F.max("msg_offset").alias("last_offset")))


def consumer_lag(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per consumer group and broker partition: end offset, commit and lag.

    Every group is paired with every partition present in the records; a
    partition without a commit for a group lags by all of its records.
    Both sides are aggregates of a few rows, and the result has a row for each
    pair.
    """
    per_group = partition_extents(records).crossJoin(offsets.select("group_id").distinct())
    commits = (offsets.groupBy("group_id", *PARTITION_KEY)
               .agg(F.max("committed_offset").alias("committed_offset")))
    joined = per_group.join(commits, ["group_id", *PARTITION_KEY], "left")
    end = F.col("last_offset") + 1
    return joined.select(
        "group_id", "topic", "part_no",
        end.alias("end_offset"),
        "committed_offset",
        F.when(F.col("committed_offset").isNotNull(), end - F.col("committed_offset"))
         .otherwise(end - F.col("first_offset")).alias("lag"),
    )


def commit_rows(read: DataFrame, group_id: str, note: str) -> DataFrame:
    """Rows of ``consumer_offsets`` for a group that has processed all records of ``read``."""
    return (read.groupBy(*PARTITION_KEY).agg((F.max("msg_offset") + 1).alias("committed_offset"))
            .select(F.lit(group_id).alias("group_id"), *PARTITION_KEY, "committed_offset",
                    F.current_timestamp().alias("commit_ts"), F.lit(note).alias("metadata")))


def kafka_starting_offsets(offsets: DataFrame, group_id: str, partitions: DataFrame | None = None) -> str:
    """The ``startingOffsets`` JSON of the Kafka source for a group's commits.

    The source wants every partition of its topics named: those of
    ``partitions`` (topic, part_no) without a commit get -2, the earliest offset.
    Collects one number per partition, which is bounded by the topic layout,
    not by the data.
    """
    spec: dict[str, dict[str, int]] = {}
    committed = committed_offsets(offsets, group_id)
    if partitions is not None:
        committed = partitions.select(*PARTITION_KEY).distinct().join(committed, list(PARTITION_KEY), "full_outer")
    for r in committed.collect():
        spec.setdefault(r["topic"], {})[str(r["part_no"])] = -2 if r["committed_offset"] is None else int(r["committed_offset"])
    return json.dumps(spec, sort_keys=True)


INTERVAL_KEY = (*PARTITION_KEY, "first_offset", "last_offset")
OFFSET_BLOCK_BITS = 12


def offset_intervals(records: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The offsets of ``records`` as intervals without gaps per partition, joined to ``earlier`` ones.

    Offsets next to one another are first joined within blocks of 4,096, so that
    the window over a whole partition sees a row for each block or gap.
    """
    block = F.shiftright("msg_offset", OFFSET_BLOCK_BITS)
    within = Window.partitionBy(*PARTITION_KEY, block).orderBy("msg_offset")
    found = (records.select(*PARTITION_KEY, "msg_offset").distinct()
             .withColumn("_run", F.col("msg_offset") - F.row_number().over(within))
             .groupBy(*PARTITION_KEY, block, "_run").agg(F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"))
             .select(*INTERVAL_KEY))
    if earlier is not None:
        found = found.unionByName(earlier.select(*INTERVAL_KEY))
    in_order = Window.partitionBy(*PARTITION_KEY).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parted = found.withColumn("_gap", F.coalesce(F.col("first_offset") > reached + 1, F.lit(False)).cast("int"))
    return (parted.withColumn("_group", F.sum("_gap").over(in_order)).groupBy(*PARTITION_KEY, "_group")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")).drop("_group"))


def outside_intervals(records: DataFrame, intervals: DataFrame) -> DataFrame:
    """Records whose offset lies in none of the intervals of its partition."""
    known = intervals.select(*[F.col(c).alias(f"_{c}") for c in INTERVAL_KEY])
    inside = ((F.col("topic") == F.col("_topic")) & (F.col("part_no") == F.col("_part_no"))
              & F.col("msg_offset").between(F.col("_first_offset"), F.col("_last_offset")))
    return records.join(known, inside, "left_anti")


def landing_audit(payloads: DataFrame, events: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per partition, its deliveries and records against the rows of the landed tables; see ``unlanded``.

    ``unlanded`` is above 0 if records are in neither table, and lower by one for
    each record that landed twice.
    """
    offsets = (payloads.groupBy(*PARTITION_KEY, "msg_offset").agg(F.count(F.lit(1)).alias("copies"))
               .groupBy(*PARTITION_KEY).agg(F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("records"),
                                            F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset")))
    counts = [t.groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias(name)) for t, name in ((events, "events"), (rejects, "rejects"))]
    joined = offsets.join(counts[0], list(PARTITION_KEY), "left").join(counts[1], list(PARTITION_KEY), "left").fillna(0, ["events", "rejects"])
    return joined.select(
        *PARTITION_KEY, "deliveries", "records", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "events", "rejects", (F.col("records") - F.col("events") - F.col("rejects")).alias("unlanded"))


def window_progress(events: DataFrame, offsets: DataFrame, size_ms: int = 600_000) -> DataFrame:
    """Per consumer group and window: events read and pending, and partitions that hold the window up.

    A partition does so from the window of its first pending event on.  Events
    are reduced to a row for each partition, window and stretch between two
    commits of any group before the groups are told apart, so their number does
    not multiply the events.
    """
    commits = offsets.groupBy("group_id", *PARTITION_KEY).agg(F.max("committed_offset").alias("committed_offset"))
    marks = commits.groupBy(*PARTITION_KEY).agg(F.sort_array(F.collect_set("committed_offset")).alias("_marks"))
    passed = F.coalesce(F.size(F.filter("_marks", lambda m: m <= F.col("msg_offset"))), F.lit(0))
    parts = (events.join(marks, list(PARTITION_KEY), "left").withColumn("_passed", F.when(F.col("_marks").isNull(), 0).otherwise(passed))
             .groupBy(*PARTITION_KEY, window_start_ms(epoch_ms("arrival_ts"), size_ms).alias("_start"), "_passed")
             .agg(F.count(F.lit(1)).alias("_events"), F.min("msg_offset").alias("_offset")))
    groups = offsets.select("group_id").distinct()
    told = (parts.join(groups).join(commits, ["group_id", *PARTITION_KEY], "left")
            .withColumn("_pending", F.col("committed_offset").isNull() | (F.col("_offset") >= F.col("committed_offset"))))
    counts = told.groupBy("group_id", "_start").agg(
        F.sum(F.when(~F.col("_pending"), F.col("_events")).otherwise(0)).alias("read_events"),
        F.sum(F.when(F.col("_pending"), F.col("_events")).otherwise(0)).alias("pending_events"))
    held = (told.filter("_pending").groupBy("group_id", *PARTITION_KEY).agg(F.min("_start").alias("_start"))
            .groupBy("group_id", "_start").agg(F.count(F.lit(1)).alias("_held")))
    so_far = Window.partitionBy("group_id").orderBy("_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lagging = F.coalesce(F.sum("_held").over(so_far), F.lit(0))
    return counts.join(held, ["group_id", "_start"], "left").select(
        "group_id", ts_from_ms("_start").alias("window_start"), ts_from_ms(F.col("_start") + size_ms).alias("window_end"),
        "read_events", "pending_events", lagging.alias("lagging_partitions"), (lagging == 0).alias("complete"))
