"""Streams on one root over growing input, against batch results over all of it."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from devpulse.operators import views
from devpulse.operators.windows import STATS_COLUMNS
from devpulse.plans import history, ingestion, live, statistics, streams
from devpulse.sinks import files, kv_store
from devpulse.sources import broker
from devpulse.streaming import app, landing, notices, sources, tables
from tests.wire_fixtures import PAYLOAD_SCHEMA, encode_message, payload_row, ts

ONCE = {"availableNow": True}


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def grow(source, folder, part, condition):
    """Add the stored payloads that meet ``condition`` to the payload table of ``folder``."""
    spark = source.sparkSession
    staged = f"{folder}/staged-{part}"
    source.filter(condition).coalesce(1).write.parquet(staged)
    os.makedirs(f"{folder}/payloads.parquet", exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            shutil.copy(f"{staged}/{name}", f"{folder}/payloads.parquet/part-{part}.parquet")
    return spark.read.parquet(f"{folder}/payloads.parquet")


@pytest.fixture()
def growing(spark, data_dir, scratch):
    """The odd payloads in three parts: each cuts through windows, and one partition lags by days."""
    source = spark.read.parquet(f"{data_dir}/odd/payloads.parquet")
    lagging = (F.col("topic") == "telemetry.v2") & (F.col("part_no") == 1)
    early = F.col("arrival_ts") < "2019-11-03 10:04:00"
    parts = [~lagging & early, ~lagging & ~early & (F.col("msg_offset") % 2 == 0), lagging | (~early & (F.col("msg_offset") % 2 == 1))]
    for name in ("product_catalog", "consumer_offsets"):
        shutil.copy(f"{data_dir}/odd/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch, lambda i: grow(source, scratch, i, parts[i])


def test_landing_and_statistics_take_later_data(spark, growing):
    folder, add = growing
    root = f"{folder}/root"
    for i in range(3):
        add(i)
        stats = streams.statistics_rollup_job(spark, folder, root)
    for minutes, batch in ((10, statistics.ten_minute_device_stats), (480, statistics.eight_hour_device_stats),
                           (720, statistics.half_day_device_stats), (1440, statistics.local_day_device_stats)):
        assert same(stats.filter(f"size_minutes = {minutes}").select(*STATS_COLUMNS), batch(spark, folder))
    written = spark.read.parquet(f"{root}/statistics/*").count()
    assert same(streams.stream_ten_minute_stats(spark, folder, root), statistics.ten_minute_device_stats(spark, folder))
    assert spark.read.parquet(f"{root}/statistics/*").count() == written  # nothing new, nothing written

    landed = streams.land_events_stream(spark, folder, root)
    assert same(landed.filter("target = 'event'").drop("target", "reject_reason"), ingestion.land_events(spark, folder))
    rejects = landed.filter("target = 'quarantine'").select("topic", "part_no", "msg_offset", "arrival_ts", "payload_bytes", "reject_reason")
    assert same(rejects, ingestion.quarantine_rejects(spark, folder))
    audit = landed.filter("target = 'audit'").select("topic", "part_no", "msg_offset", "arrival_ts", "device_id")
    assert same(audit, ingestion.blank_timestamp_audit(spark, folder).withColumnRenamed("deviceId", "device_id"))
    intervals = spark.read.parquet(landing.batch_folder(f"{root}/landed/landed_offsets", 2))
    assert intervals.count() == 4  # one for each partition, as no offset is missing


def test_application_takes_later_data(spark, growing):
    folder, add = growing
    root = f"{folder}/root"
    for i in range(3):
        payloads = add(i)
        log = streams.telemetry_streaming_app(spark, folder, root)
    assert same(app.running_counts(spark, app.AppConfig(root)).drop("revision"), live.running_counts_legacy(spark, folder))
    as_of = live.latest_arrival(payloads)
    entries = lambda d: d.select("key", F.array_sort(F.map_entries("fields")).alias("f"), "expires_at")
    for at in (as_of, as_of - 30 * 3_600_000):
        expected = live.recent_activity_job(spark, folder, at).unionByName(live.product_liveness_job(spark, folder, at))
        assert same(entries(streams.published_store_view(spark, folder, at, root)), entries(expected))
    assert log.count() == spark.read.parquet(f"{root}/kv_log/*/*").count()  # runs without new records publish nothing
    days = streams.application_days_job(spark, folder, root).collect()
    assert sum(d.events for d in days) == ingestion.land_events(spark, folder).count()
    assert all(d.events == d.recent_messages == d.history_messages == d.product_messages for d in days)


def test_repeated_batches_change_nothing(spark, data_dir, scratch):
    """As if each query had stopped before it noted its last batch."""
    url, props = "jdbc:derby:memory:apphistory;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    folder = f"{data_dir}/odd"
    cfg = app.AppConfig(root=f"{scratch}/app", jdbc_url=url, jdbc_table="stat_history", jdbc_properties=props)
    catalog = spark.read.parquet(f"{folder}/product_catalog.parquet")
    run = lambda: app.run_replay(spark, sources.table_stream(spark, folder, "payloads"), catalog, cfg)
    run()
    totals = app.running_counts(spark, cfg).drop("revision").collect()
    for query in ("landing", "tables"):
        commits = f"{cfg.root}/checkpoints/{query}/commits"
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        for name in (f"{last}", f".{last}.crc"):
            os.remove(f"{commits}/{name}")
    run()
    assert sorted(map(str, app.running_counts(spark, cfg).drop("revision").collect())) == sorted(map(str, totals))
    assert same(tables.statistics(spark, cfg.root).filter("size_minutes = 10").select(*STATS_COLUMNS), statistics.ten_minute_device_stats(spark, folder))
    stored = spark.read.jdbc(url, "stat_history", properties=props)
    expected = history.accepted_history(spark, folder).drop("month")
    assert same(stored.select(*expected.columns), expected)


def test_live_mode_publishes_the_same_store(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    cfg = app.AppConfig(root=f"{scratch}/app")
    catalog = spark.read.parquet(f"{folder}/product_catalog.parquet")
    queries = app.start_live(spark, sources.table_stream(spark, folder, "payloads"), catalog, cfg, every="1 second")
    try:
        for name in ("landing", "tables"):
            queries[name].processAllAvailable()
        as_of = live.latest_arrival(spark.read.parquet(f"{folder}/payloads.parquet"))
        for _ in range(90):  # the clock closes the last windows once a turn has brought nothing new
            published = files.read_latest(spark, f"{cfg.root}/published")  # one that is being written has no schema yet
            if published is not None and published.agg(F.max("until_ms")).first()[0] > as_of + 86_400_000:
                break
            assert queries["publishing"].exception() is None
            queries["publishing"].awaitTermination(1)
    finally:
        for q in queries.values():
            q.stop()
    view = kv_store.store_view(app.record_log(spark, cfg), as_of)
    expected = live.recent_activity_job(spark, folder, as_of).unionByName(live.product_liveness_job(spark, folder, as_of))
    entries = lambda d: d.select("key", F.array_sort(F.map_entries("fields")).alias("f"), "expires_at")
    assert same(entries(view), entries(expected))


def test_landing_resumes_from_committed_offsets(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    offsets = spark.read.parquet(f"{folder}/consumer_offsets.parquet")
    stream = sources.from_committed(sources.table_stream(spark, folder, "payloads"), offsets, "iot-stat")
    landing.start_landing(stream, f"{scratch}/landed", f"{scratch}/ck", trigger=ONCE).awaitTermination()
    landed = landing.landed_events(spark, f"{scratch}/landed")
    expected = broker.pending_records(ingestion.land_events(spark, folder), offsets, "iot-stat")
    assert same(landed, expected)
    assert landed.count() < ingestion.land_events(spark, folder).count()
    commits = spark.read.parquet(f"{scratch}/landed/consumer_offsets/*")
    assert broker.pending_records(spark.read.parquet(f"{folder}/payloads.parquet"), commits).count() == 0


def test_audit_finds_lost_and_repeated_records(spark, data_dir, scratch):
    assert [r.unlanded for r in streams.landing_audit(spark, f"{data_dir}/odd", scratch).collect()] == [0] * 4
    events, rejects = landing.landed_events(spark, f"{scratch}/landed"), landing.quarantined(spark, f"{scratch}/landed")
    payloads = spark.read.parquet(f"{data_dir}/odd/payloads.parquet")
    first = events.groupBy("topic", "part_no").agg(F.min("msg_offset").alias("msg_offset"))
    lost = events.join(first, ["topic", "part_no", "msg_offset"], "left_anti")
    twice = events.unionByName(events.join(first, ["topic", "part_no", "msg_offset"], "left_semi"))
    for landed, unlanded in ((lost, 1), (twice, -1)):
        assert {r.unlanded for r in broker.landing_audit(payloads, landed, rejects).collect()} == {unlanded}


def test_strict_landing_fails(spark, data_dir, scratch):
    with pytest.raises(Exception, match="rejected records"):
        streams.land_events_stream(spark, f"{data_dir}/odd", scratch, strict=True)


def test_offset_intervals(spark):
    offsets = lambda *spans: spark.createDataFrame([("t", p, i) for p, a, b in spans for i in range(a, b)], "topic string, part_no int, msg_offset long")
    first = broker.offset_intervals(offsets((0, 5, 9000), (0, 9001, 9003), (1, 0, 1)))
    assert sorted(map(tuple, first.collect())) == [("t", 0, 5, 8999), ("t", 0, 9001, 9002), ("t", 1, 0, 0)]
    later = offsets((0, 0, 10), (0, 8998, 9010), (2, 7, 8))
    assert sorted(r.msg_offset for r in broker.outside_intervals(later, first).collect()) == [0, 1, 2, 3, 4, 7, 9000, *range(9003, 9010)]
    assert sorted(map(tuple, broker.offset_intervals(later, first).collect())) == [("t", 0, 0, 9009), ("t", 1, 0, 0), ("t", 2, 7, 7)]


def test_kafka_offsets_name_every_partition(spark):
    offsets = spark.createDataFrame([("g", "t", 0, 12), ("other", "t", 1, 3)], "group_id string, topic string, part_no int, committed_offset long")
    partitions = spark.createDataFrame([("t", 0), ("t", 1), ("u", 0)], "topic string, part_no int")
    assert broker.kafka_starting_offsets(offsets, "g", partitions) == '{"t": {"0": 12, "1": -2}, "u": {"0": -2}}'


def expected_notices(folder, spark, ttl_ms=600_000):
    """Changes of state found by walking through each product's window rows."""
    names = {r.product_key: r.product_name for r in spark.read.parquet(f"{folder}/product_catalog.parquet").collect()}
    ends, found = {}, set()
    for key, end in statistics.product_window_counts(spark, folder).select("product_key", F.unix_millis("window_end")).collect():
        ends.setdefault(key, set()).add(end)
    for key, rows in ends.items():
        until = None
        for end in sorted(rows):
            if until is None or end > until:
                found |= {(key, until, "offline", names.get(key))} if until else set()
                found.add((key, end, "online", names.get(key)))
            until = end + ttl_ms
        found.add((key, until, "offline", names.get(key)))
    return found


def test_notices_follow_later_data_and_are_sent_once(spark, growing):
    folder, add = growing
    root = f"{folder}/root"
    for i in range(3):
        add(i)
        found = streams.product_notices_job(spark, folder, root).withColumn("notice_at", F.unix_millis("notice_at")).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == expected_notices(folder, spark)
    log = notices.notice_log(spark, root)
    sent = log.count()
    assert 0 < sent and log.groupBy("product_key", "notice_at", "number").count().filter("count > 1").isEmpty()
    streams.product_notices_job(spark, folder, root)
    assert notices.notice_log(spark, root).count() == sent

    periods = live.product_offline_periods(spark, folder).select("product_key", F.col("offline_from").alias("notice_at"))
    offline = spark.createDataFrame([(r.product_key, r.notice_at) for r in found if r.state == "offline"], "product_key string, at long")
    last = offline.groupBy("product_key").agg(F.max("at").alias("at"))
    assert same(offline.exceptAll(last).select("product_key", F.timestamp_millis("at").alias("notice_at")), periods)


def test_a_silent_product_gets_its_offline_notice_when_time_passes(spark, growing):
    folder, add = growing
    root, catalog = f"{folder}/root", spark.read.parquet(f"{folder}/product_catalog.parquet")
    add(0)
    streams.product_notices_job(spark, folder, root)
    pending = notices.upcoming(spark, root, catalog)
    last = pending.filter("state = 'offline'").agg(F.max(F.unix_millis("notice_at"))).first()[0]
    notices.send(spark, root, catalog, last - 1)
    assert notices.upcoming(spark, root, catalog).count() >= 1
    notices.send(spark, root, catalog, last)
    assert notices.upcoming(spark, root, catalog).isEmpty()


def test_values_are_shuffled_before_copies_are_looked_for(spark):
    rows = spark.createDataFrame([("t", 1, i % 5, b"made up") for i in range(10)], "topic string, part_no int, msg_offset long, value binary")
    once = landing.one_of_each_record(rows)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Aggregate" not in plan.split("Exchange", 1)[1]
    assert once.count() == 5


def test_records_of_a_large_input_go_to_more_partitions(spark):
    made_up = spark.createDataFrame([("t", 0, i % 5) for i in range(10)], "topic string, part_no int, msg_offset long")
    once = landing.one_of_each_record(made_up, 20)
    assert once.rdd.getNumPartitions() == 20 and once.count() == 5


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_values_of_plain_events_are_dropped_where_they_are_read(spark):
    values = [encode_message(deviceId="d", productKey="p", dataType="t", dateTime=time) for time in ("1572307200000", " ", "soon")] + [b"\x07"]
    rows = spark.createDataFrame([payload_row(i, "2019-11-03 10:00:00", value) for i, value in enumerate(values)], PAYLOAD_SCHEMA)
    kept = {r.msg_offset: (r.reject_reason, r.value) for r in landing.decoded_for_landing(rows).collect()}
    assert kept == {0: (None, None), 1: (None, values[1]), 2: ("bad_time", values[2]), 3: ("undecodable", values[3])}


def test_rows_of_a_single_batch_are_not_compared_with_one_another(spark, scratch):
    key = ("window_start", "product_key")
    made_up = lambda count, revision: spark.createDataFrame([(None, None, "p", count, revision)], tables.PRODUCTS_SCHEMA)
    made_up(1, 0).write.parquet(landing.batch_folder(f"{scratch}/product_counts", 0))
    once = tables.product_counts(spark, scratch)
    assert "Aggregate" not in plan_of(once) and [r.event_count for r in once.collect()] == [1]
    made_up(3, 1).write.parquet(landing.batch_folder(f"{scratch}/product_counts", 1))
    assert [r.event_count for r in tables.product_counts(spark, scratch).collect()] == [3]


def test_running_totals_sort_the_windows_once(spark):
    start = ts("2019-11-03 10:00:00")
    made_up = spark.createDataFrame([(10, start, start, "d", "t", "p", 0, 0, 1, 1, 0)], tables.STATISTICS_SCHEMA)
    assert plan_of(views.running_counts_legacy(made_up)).count("Sort [") == 1


def test_the_last_total_of_a_window_is_told_without_another_sort(spark):
    ten, later = ts("2019-11-03 10:10:00"), ts("2019-11-03 10:20:00")
    made_up = spark.createDataFrame([(10, start, start, "d", kind, "p", 0, 18_000_000 + at, 1, 1, 0) for start, kind, at in (
        (ten, "a", 5), (ten, "b", 5), (ten, "c", 4), (later, "a", 9))], tables.STATISTICS_SCHEMA)
    totals = views.running_counts_legacy(made_up).withColumn("last", views.ends_window())
    assert plan_of(totals).count("Sort [") == 1
    assert {(r.data_type, r.total) for r in totals.filter("last").collect()} == {("b", 3), ("a", 4)}
