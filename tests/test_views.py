"""Snapshots, running totals, liveness and key-value records.

The first tests run the small invented event table whose expected rows were
worked out by hand; the others compare with the row-by-row store model.
"""

import datetime as dt

import pytest

from devpulse.operators import kv, views, windows
from devpulse.plans import live
from tests import model
from tests.helpers import keyed, ms, rows
from tests.wire_fixtures import ts

# (seq, arrival, device, product, type, device time, payload bytes); made up for the tests.
GOLDEN_EVENTS = [
    (1, "2019-11-30 11:50:00", "d1", "", "gps", 0, 40),
    (2, "2019-11-30 11:55:00", "d1", "pA", "gps", 2000, 50),
    (3, "2019-11-30 11:59:59.999", "d1", "pB", "gps", 1000, 60),
    (4, "2019-11-30 12:00:00", "d1", "pA", "gps", 1575115200000, 40),
    (5, "2019-11-30 12:01:00", "d1", "pA", "gps", 3000, 40),
    (6, "2019-11-30 12:02:00", "d1", "pA", "alarm", 4000, 30),
    (7, "2019-11-30 15:59:00", "d2", "pA", "gps", 5000, 70),
    (8, "2019-11-30 16:00:00", "d2", "pA", "gps", 6000, 70),
    (9, "2019-12-01 04:00:00", "d2", "pA", "gps", 7000, 70),
    (10, "2019-12-02 05:00:00", "d2", "pA", "gps", 8000, 70),
    (11, "2019-12-02 05:01:00", "d3", "pX", "gps", 0, 20),
]


@pytest.fixture(scope="module")
def golden(spark):
    data = [("t", 0, seq, ts(a), d, p, t, e, b, False) for seq, a, d, p, t, e, b in GOLDEN_EVENTS]
    return spark.createDataFrame(
        data, "topic string, part_no int, msg_offset bigint, arrival_ts timestamp, device_id string, "
              "product_key string, data_type string, event_ms bigint, payload_bytes bigint, blank_time boolean")


def test_golden_ten_minute_stats_and_running_totals(golden):
    stats = windows.device_stats(golden, "10 minutes")
    legacy = keyed(views.running_counts_legacy(stats), "window_start", "device_id", "data_type")
    daily = keyed(views.running_counts_daily(stats), "window_start", "device_id", "data_type")
    got = keyed(stats, "window_start", "device_id", "data_type")
    expected = [
        ("2019-11-30 11:50", "d1", "gps", "pA", 2000, 1575115199999, 3, 150, 3, 3),
        ("2019-11-30 12:00", "d1", "gps", "pA", 1575115200000, 1575115260000, 2, 80, 2, 6),
        ("2019-11-30 12:00", "d1", "alarm", "pA", 4000, 1575115320000, 1, 30, 1, 6),
        ("2019-11-30 15:50", "d2", "gps", "pA", 5000, 1575129540000, 1, 70, 1, 1),
        ("2019-11-30 16:00", "d2", "gps", "pA", 6000, 1575129600000, 1, 70, 2, 1),
        ("2019-12-01 04:00", "d2", "gps", "pA", 7000, 1575172800000, 1, 70, 3, 2),
        ("2019-12-02 05:00", "d2", "gps", "pA", 8000, 1575262800000, 1, 70, 1, 1),
        ("2019-12-02 05:00", "d3", "gps", "pX", 0, 1575262860000, 1, 20, 1, 1),
    ]
    assert len(got) == len(expected)
    for w, d, t, p, first, last, n, b, leg, day in expected:
        k = (model.to_ms(ts(w)), d, t)
        g = got[k]
        assert (g["product_key"], g["first_event_ms"], g["last_arrival_ms"], g["msg_count"],
                g["traffic_bytes"]) == (p, first, last, n, b)
        assert legacy[k]["total"] == leg
        assert daily[k]["total"] == day


def test_golden_history(golden):
    from devpulse.operators import history
    stats = windows.device_stats(golden, "12 hours", "4 hours")
    got = sorted((ms(r["window_start"]), r["devid"], r["msgtype"], r["productkey"], r["count"], r["date"])
                 for r in rows(history.history_rows(stats)))
    expected = sorted([
        ("2019-11-30 04:00", "d1", "alarm", "pA", 1, "2019-11-30"),
        ("2019-11-30 04:00", "d1", "gps", "pA", 5, "2019-11-30"),
        ("2019-11-30 04:00", "d2", "gps", "pA", 1, "2019-11-30"),
        ("2019-11-30 16:00", "d2", "gps", "pA", 1, "2019-12-01"),
        ("2019-12-01 04:00", "d2", "gps", "pA", 1, "2019-12-01"),
        ("2019-12-02 04:00", "d2", "gps", "pA", 1, "2019-12-02"),
        ("2019-12-02 04:00", "d3", "gps", "pX", 1, "2019-12-02"),
    ])
    assert got == [(model.to_ms(ts(w)), d, t, p, c, dt.date.fromisoformat(day))
                   for w, d, t, p, c, day in expected]


SNAPSHOTS = [
    ("2019-11-30 12:05", {"pA:d1:gps": 3}, {"pA:d1": 3}, {"pA": 3, "pB": 1}),
    ("2019-11-30 12:10", {"pA:d1:alarm": 1, "pA:d1:gps": 2}, {"pA:d1": 1}, {"pA": 3}),
    ("2019-11-30 12:20", {}, {"pA:d1": 1}, {}),
    ("2019-12-02 04:30", {}, {}, {}),
    ("2019-12-02 05:10", {"pA:d2:gps": 1, "pX:d3:gps": 1}, {"pA:d2": 1, "pX:d3": 1}, {"pA": 1, "pX": 1}),
]


@pytest.mark.parametrize("as_of,latest,running,online", SNAPSHOTS)
def test_golden_snapshots(spark, golden, as_of, latest, running, online):
    stats = windows.device_stats(golden, "10 minutes")
    snap = kv.latest_records(views.latest_stats(stats, as_of, 600))
    assert {r["key"][len("10min:"):]: int(r["fields"]["count"]) for r in rows(snap)} == latest
    run = kv.running_records(views.running_at(views.running_counts_legacy(stats), as_of))
    assert {r["key"][len("dayNow:"):]: int(r["fields"]["count"]) for r in rows(run)} == running
    catalog = spark.createDataFrame([("pA", "Tracker"), ("pB", "Scale")], "product_key string, product_name string")
    from devpulse.operators.catalog import with_product_names
    counts = with_product_names(windows.product_counts(golden, 300), catalog)
    on = rows(kv.online_records(views.online_products(counts, as_of, 600)))
    assert {r["key"][len("Online:"):]: int(r["fields"]["event count"]) for r in on} == online
    for r in on:
        assert ("product name" in r["fields"]) == (r["key"] != "Online:pX")


@pytest.fixture(scope="module")
def stats_by_folder(data_dir):
    return {f: model.device_stats(model.events_from(model.records(f"{data_dir}/{f}")), 600_000)
            for f in ("sf0.01", "odd")}


@pytest.fixture(scope="module")
def sf_stats(stats_by_folder):
    return stats_by_folder["sf0.01"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_running_counts_legacy_matches_store_model(spark, data_dir, stats_by_folder, folder):
    got = keyed(live.running_counts_legacy(spark, f"{data_dir}/{folder}"), "window_start", "device_id", "data_type")
    expected = model.legacy_running(stats_by_folder[folder])
    assert {k: v["total"] for k, v in got.items()} == expected


def test_running_counts_daily(spark, data_dir, sf_stats):
    got = keyed(live.running_counts_daily(spark, f"{data_dir}/sf0.01"), "window_start", "device_id", "data_type")
    for (ws, dev, typ), m in sf_stats.items():
        day = model.local_date(ws)
        exp = sum(o["msg_count"] for (ws2, dev2, _), o in sf_stats.items()
                  if dev2 == dev and o["product_key"] == m["product_key"]
                  and model.local_date(ws2) == day and ws2 <= ws) if len(sf_stats) < 20000 else None
        assert got[(ws, dev, typ)]["total"] == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recent_activity_job_matches_store_replay(spark, data_dir, stats_by_folder, folder):
    """Replaying every window write in order into a dict store gives the job's view."""
    sf_stats = stats_by_folder[folder]
    as_of = max(m["window_end_ms"] for m in sf_stats.values()) - 3_600_000
    totals = model.legacy_running(sf_stats)
    store = {}
    writes = []
    for (ws, dev, typ), m in sf_stats.items():
        writes.append(((m["window_end_ms"], m["last_arrival_ms"], typ), "10min", (ws, dev, typ), m))
    for _, kind, (ws, dev, typ), m in sorted(writes, key=lambda w: w[0]):
        end = m["window_end_ms"]
        if end > as_of:
            continue
        store[f"10min:{m['product_key']}:{dev}:{typ}"] = (str(m["msg_count"]), end + 600_000)
        store[f"dayNow:{m['product_key']}:{dev}"] = (str(totals[(ws, dev, typ)]), end + 86_400_000)
    expected = {k: v for k, v in store.items() if v[1] > as_of}
    got = rows(live.recent_activity_job(spark, f"{data_dir}/{folder}", as_of))
    assert {r["key"]: (r["fields"]["count"], ms(r["expires_at"])) for r in got} == expected


def test_kv_state_restore(spark, data_dir):
    got = keyed(live.kv_state_restore(spark, f"{data_dir}/odd"), "key")
    for r in model.read_rows(f"{data_dir}/odd", "kv_state"):
        g = got[(r["key"],)]
        parts = r["key"].split(":")
        assert g["kind"] == parts[0]
        fields = dict(r["fields"])
        text = fields.get("event count") if parts[0] == "Online" else fields.get("count")
        exp = model.strict_long(text) if parts[0] in ("Online", "10min", "dayNow") else None
        assert g["count"] == exp
        if r["ttl_seconds"] == -1:
            assert g["expires_at"] is None
        else:
            assert ms(g["expires_at"]) == model.to_ms(r["dumped_at"]) + r["ttl_seconds"] * 1000


def test_store_dump_reconcile_round_trip(spark, data_dir):
    from pyspark.sql import functions as F
    from devpulse.plans.common import replayed_events

    folder = f"{data_dir}/sf0.01"
    events = replayed_events(spark, folder)
    as_of = model.from_ms(max(m["window_end_ms"] for m in model.device_stats(
        model.events_from(model.records(folder)), 600_000).values()) - 3_600_000)
    store = live.store_at(spark, events, folder, as_of).persist()
    # a dump written from the rebuilt store itself, then altered on purpose
    dump = store.select("key", "fields",
                        ((F.unix_millis("expires_at") - F.lit(model.to_ms(as_of))) / 1000).cast("bigint")
                        .alias("ttl_seconds"),
                        F.lit(as_of).cast("timestamp").alias("dumped_at"))
    keys = sorted(r.key for r in store.select("key").collect())
    dropped, changed = keys[0], next(k for k in keys if k.startswith("dayNow:"))
    altered = (dump.filter(F.col("key") != dropped)
               .withColumn("fields", F.when(F.col("key") == changed,
                                            F.map_concat(F.map_filter("fields", lambda k, v: k != "count"),
                                                         F.create_map(F.lit("count"), F.lit("-1"))))
                           .otherwise(F.col("fields")))
               .unionByName(spark.createDataFrame(
                   [("dayNow:x:made-up", {"count": "1"}, 60, as_of)],
                   "key string, fields map<string,string>, ttl_seconds bigint, dumped_at timestamp")))
    got = {r.key: r.status for r in kv.reconcile_dump(altered, store).collect()}
    assert got.pop(dropped) == "only_rebuilt"
    assert got.pop(changed) == "count_differs"
    assert got.pop("dayNow:x:made-up") == "only_dumped"
    assert set(got.values()) == {"match"}
    assert len(live.store_dump_reconcile(spark, folder).collect()) > 0
