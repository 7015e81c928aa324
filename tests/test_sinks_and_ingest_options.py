"""Sinks and ingestion options: JDBC exactly-once appends, strict mode, fan-out."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from devpulse.operators import ingest, json_body
from devpulse.plans import history, ingestion, live, statistics
from devpulse.sinks import jdbc, kv_store, topic
from devpulse.sources.payloads import decode_messages
from tests.wire_fixtures import encode_message, payload_row, PAYLOAD_SCHEMA


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_append_is_exactly_once(spark):
    url = "jdbc:derby:memory:historydb;create=true"
    rows = spark.createDataFrame(
        [(f"d{i}", "pA", "gps", i) for i in range(2500)],
        "devid string, productkey string, msgtype string, count bigint")
    assert jdbc.append_batch(rows, "first", 7, url, "stat_hist", DERBY)
    assert not jdbc.append_batch(rows, "first", 7, url, "stat_hist", DERBY)  # a replayed batch
    assert jdbc.append_batch(rows.limit(10), "first", 8, url, "stat_hist", DERBY)
    assert jdbc.append_batch(rows.limit(5), "second", 7, url, "stat_hist", DERBY)  # a new checkpoint
    assert spark.read.jdbc(url, "stat_hist", properties=DERBY).count() == 2515


def test_jdbc_append_fails_whole_and_keeps_equal_rows_of_an_existing_table(spark):
    url = "jdbc:derby:memory:strictdb;create=true"
    conn = jdbc._connection(spark, url, DERBY)
    jdbc._execute(conn, "CREATE TABLE hist (devid VARCHAR(20), productkey VARCHAR(20), day DATE, total BIGINT "
                        "CHECK (total < 100), msgtype VARCHAR(9), written VARCHAR(8))")
    conn.close()
    layout = "devid string, productkey string, day date, total bigint, msgtype string, written string"
    day = dt.date(2019, 11, 1)
    good = spark.createDataFrame([("d", "p", day, 1, "gps", "12:00:00")] * 2, layout)
    bad = good.union(spark.createDataFrame([("d", "p", day, 100, "gps", "12:00:00")], layout))
    with pytest.raises(Exception, match="constraint"):
        jdbc.append_batch(bad, "run", 0, url, "hist", DERBY)
    assert spark.read.jdbc(url, "hist", properties=DERBY).count() == 0
    assert jdbc.append_batch(good, "run", 0, url, "hist", DERBY)  # the replay after the fault is mended
    assert spark.read.jdbc(url, "hist", properties=DERBY).count() == 2
    left = spark.read.jdbc(url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t", properties=DERBY)
    assert {r[0].upper() for r in left.collect()} == {"HIST", "HIST_APPENDS"}  # no staging table stays


def recording_client(path):
    """A store client that notes each call as a line of a file."""
    class Client:
        def __getattr__(self, name):
            if name in ("pipeline", "close"):
                raise AttributeError(name)

            def call(*args, **kwargs):
                with open(path, "a") as f:
                    f.write(json.dumps([name, *args, *kwargs.values()]) + "\n")
            return call
    return Client


def test_jobs_write_what_they_return(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    for job in (live.recent_activity_job, live.product_liveness_job):
        path = f"{scratch}/{job.__name__}"
        records = job(spark, folder, client_factory=recording_client(path)).collect()
        with open(path) as f:
            calls = [json.loads(line) for line in f]
        assert records and {c[1]: c[2] for c in calls if c[0] == "hset"} == {r.key: r.fields for r in records}

    rejected = ingestion.quarantine_rejects(spark, folder, f"{scratch}/rejects").count()
    written = spark.read.parquet(f"{scratch}/rejects")
    assert rejected and written.count() == rejected and "value" in written.columns
    with pytest.raises(ValueError, match="rejected"):
        ingestion.quarantine_rejects(spark, folder, strict=True)

    url = "jdbc:derby:memory:appends;create=true"
    first = history.history_db_append(spark, folder, url, properties=DERBY).count()
    assert first == history.accepted_history(spark, folder).count()
    assert history.history_db_append(spark, folder, url, properties=DERBY).count() == first  # the same input again


def test_default_runs_keep_rejects_and_lines(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    routed = history.route_history_months(spark, folder, root=scratch)
    rejected = spark.read.parquet(f"{scratch}/rejects")
    assert 0 < rejected.count() == routed.filter("NOT accepted").count()
    with pytest.raises(ValueError, match="outside accepted months"):
        history.route_history_months(spark, folder, strict=True)
    lines = statistics.tuple_text_records(spark, folder, path=f"{scratch}/lines")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/lines").collect()) == sorted(r.line for r in lines.collect())


def test_database_history_grows_with_its_input(spark, data_dir, scratch):
    """The second run sees more records, also of half-days that the first has appended."""
    url = "jdbc:derby:memory:growth;create=true"
    payloads = spark.read.parquet(f"{data_dir}/odd/payloads.parquet")
    payloads.filter("arrival_ts < '2019-11-04 07:00:00'").write.parquet(f"{scratch}/payloads.parquet")
    history.history_db_append(spark, scratch, url, properties=DERBY)
    payloads.filter("arrival_ts >= '2019-11-04 07:00:00'").write.mode("append").parquet(f"{scratch}/payloads.parquet")
    for _ in range(2):
        stored = history.history_db_append(spark, scratch, url, properties=DERBY)
    key = ["devid", "msgtype", "date", "update"]
    total = lambda rows: {tuple(r)[:4]: r[4] for r in rows.groupBy(*key).agg(F.sum("count")).collect()}
    accepted = history.accepted_history(spark, scratch)
    assert total(stored.toDF(*[c.lower() for c in stored.columns])) == total(accepted)
    assert accepted.count() < stored.count() < 1.2 * accepted.count()  # only half-days that were cut through have two rows


def test_store_write_replaces_the_whole_record(spark, scratch):
    record = spark.sql("SELECT 'Online:p' AS key, map('event count', '3') AS fields, "
                       "timestamp_millis(1572566400000) AS expires_at")
    kv_store.write_to_store(record, recording_client(f"{scratch}/calls"))
    with open(f"{scratch}/calls") as f:
        assert [json.loads(line) for line in f] == [
            ["delete", "Online:p"], ["hset", "Online:p", {"event count": "3"}], ["pexpireat", "Online:p", 1572566400000]]


def test_strict_validation_fails_on_rejects(spark):
    # made-up records for the test: one valid, one without a device time
    good = encode_message(deviceId="d1", productKey="p", dataType="gps", dateTime="1")
    bad = encode_message(deviceId="d1", productKey="p", dataType="gps")
    df = spark.createDataFrame([payload_row(1, "2019-11-01 00:00:00", good),
                                payload_row(2, "2019-11-01 00:00:01", bad)], PAYLOAD_SCHEMA)
    decoded = decode_messages(df, ingest.EVENT_FIELDS)
    events, rejects = ingest.validate(decoded)
    assert events.count() == 1 and [r.reject_reason for r in rejects.collect()] == ["missing_time"]
    with pytest.raises(ValueError, match="missing_time"):
        ingest.validate(decoded, on_error="fail")


def test_stamp_arrival_and_fan_out(spark):
    df = spark.createDataFrame([(1, 1572566400000)], "id int, broker_ms bigint") \
        .withColumn("broker_ts", F.timestamp_millis("broker_ms"))
    stamped = ingest.stamp_arrival(df, "broker_ts")
    assert stamped.first().arrival_ts == stamped.first().broker_ts
    assert ingest.stamp_arrival(df).first().arrival_ts is not None
    seen = []
    topic.fan_out({"a": lambda b, i: seen.append(("a", i, b.count())),
                   "b": lambda b, i: seen.append(("b", i, b.count()))})(df, 3)
    assert seen == [("a", 3, 1), ("b", 3, 1)]
    rows = topic.to_topic_rows(spark.createDataFrame([("(é,1)",)], "line string")).collect()
    assert rows[0].value == "(é,1)".encode("utf-8")


def test_generic_json_expand_and_export(spark):
    # made-up bodies for the test
    df = spark.createDataFrame([('{"a": 1, "b": {"c": "x"}, "z": true}',), ("[1]",), (None,)], "body string")
    out = json_body.expand_json(df, "body", "a bigint, b struct<c string>", "rec").collect()
    assert out[0].rec.a == 1 and out[0].rec.b.c == "x"
    assert out[2].rec is None
    lines = json_body.export_json(spark.createDataFrame([(1, None)], "x int, y string")).collect()
    assert lines[0].json == '{"x":1,"y":null}'


def test_strict_month_routing(spark):
    from devpulse.operators import history as routing
    rows = spark.createDataFrame([("d", "p", dt.date(2019, 10, 31), 1, "gps", "12:00:00"),
                                  ("d", "p", dt.date(2019, 11, 1), 1, "gps", "12:00:00")],
                                 "devid string, productkey string, date date, count bigint, msgtype string, update string")
    routed = routing.route_months(rows)
    accepted, rejected = routing.split_routed(routed)
    assert accepted.count() == 1 and rejected.first().date == dt.date(2019, 10, 31)
    with pytest.raises(ValueError):
        routing.split_routed(routed, strict=True)
    assert routing.route_months(rows, None, None).filter("accepted").count() == 2


DEVICE_TIMES = [
    ("2000", 2000, None), ("+12", 12, None), ("-5", -5, None), ("0", 0, None),
    ("", "arrival", None), ("   ", "arrival", None), ("\t", "arrival", None),
    (None, None, "missing_time"), (" 12 ", None, "bad_time"), ("1.5", None, "bad_time"),
    ("2019-11-30", None, "bad_time"), ("9223372036854775808", None, "bad_time"),
    ("-9223372036854775808", -9223372036854775808, None), ("12\n", None, "bad_time"),
]


def test_device_time_rules(spark):
    # made-up messages for the test, one per device-time spelling
    rows = [payload_row(i, "2019-11-30 12:00:00",
                        encode_message(deviceId="d", productKey="p", dataType="gps", dateTime=t))
            for i, (t, _, _) in enumerate(DEVICE_TIMES)]
    decoded = decode_messages(spark.createDataFrame(rows, PAYLOAD_SCHEMA), ingest.EVENT_FIELDS)
    events, rejected = ingest.validate(decoded)
    got = {r.msg_offset: r.event_ms for r in events.collect()}
    reasons = {r.msg_offset: r.reject_reason for r in rejected.collect()}
    arrival = 1575115200000
    for i, (_, ms, reason) in enumerate(DEVICE_TIMES):
        if reason:
            assert reasons[i] == reason and i not in got
        else:
            assert got[i] == (arrival if ms == "arrival" else ms)
