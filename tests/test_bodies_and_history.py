"""JSON bodies, history jobs and the restart of running totals."""

import json
import re
from collections import Counter, defaultdict

import pytest

from devpulse.operators import history as hist_ops
from devpulse.plans import bodies, history
from devpulse.sinks import files
from tests import model
from tests.helpers import keyed, rows


def _parse(body):
    """Python's view of a body: (kind, value) with last-wins duplicate keys."""
    if body is None:
        return "null", None
    if re.fullmatch(r"\s*", body):
        return "blank", None
    try:
        v = json.loads(body)
    except ValueError:
        return "invalid", None
    return ("object" if isinstance(v, dict) else "other"), v


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool) and -(1 << 63) <= x < (1 << 63)


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_body_record_and_readings(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    archive = model.read_rows(path, "message_archive")
    rec = keyed(bodies.body_json_record(spark, path), "seq")
    readings = {(r["seq"], r["pos"]): (r["k"], r["v"]) for r in rows(bodies.body_json_readings(spark, path))}
    exp_readings = {}
    for a in archive:
        kind, v = _parse(a["body"])
        g = rec[(a["seq"],)]
        assert g["body_kind"] == kind, a["body"][:200]
        if kind == "object":
            assert g["bat"] == (v.get("bat") if _is_int(v.get("bat")) else None)
            assert g["sig"] == (v.get("sig") if _is_int(v.get("sig")) else None)
            t = v.get("temp")
            assert g["temp"] == (float(t) if _is_num(t) else None)
            meta = v.get("meta")
            fw = meta.get("fw") if isinstance(meta, dict) else None
            assert g["fw"] == (fw if isinstance(fw, str) else None)
            rd = v.get("readings")
            assert g["n_readings"] == (len(rd) if isinstance(rd, list) else None)
        lst = v if isinstance(v, list) else (v.get("readings") if isinstance(v, dict) else None)
        if kind in ("object", "other") and isinstance(lst, list):
            for i, el in enumerate(lst):
                if isinstance(el, dict):
                    k, val = el.get("k"), el.get("v")
                    exp_readings[(a["seq"], i)] = (k if isinstance(k, str) else None,
                                                   float(val) if _is_num(val) else None)
    assert readings.keys() == exp_readings.keys()
    for key, (k, v) in exp_readings.items():
        assert readings[key][0] == k
        assert (readings[key][1] is None and v is None) or abs(readings[key][1] - v) <= 1e-9 * max(1, abs(v))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_body_map(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    got = keyed(bodies.body_json_map(spark, path), "seq")
    for a in model.read_rows(path, "message_archive"):
        kind, v = _parse(a["body"])
        g = got[(a["seq"],)]
        if kind in ("null", "blank"):
            assert g["members"] == {} and g["n_members"] == 0
        elif kind == "object":
            assert set(g["members"]) == set(v)
            for k, text in g["members"].items():
                assert text == json.dumps(v[k], separators=(",", ":"), ensure_ascii=False)
            assert g["n_members"] == len(v)
        else:
            assert g["members"] is None and g["n_members"] is None


def test_history_rows_and_routing(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    events = model.events_from(model.records(path))
    stats = model.device_stats(events, 12 * model.HOUR, 4 * model.HOUR)
    routed = keyed(history.route_history_months(spark, path), "window_start", "devid", "msgtype")
    assert set(routed) == set(stats)
    import datetime as dt
    for k, m in stats.items():
        r = routed[k]
        day = model.local_date(m["last_arrival_ms"])
        upd = model.from_ms(m["window_end_ms"] + 8 * model.HOUR).strftime("%H:%M:%S")
        assert (r["date"], r["update"], r["count"], r["productkey"]) == (day, upd, m["msg_count"], m["product_key"])
        assert r["month"] == day.replace(day=1)
        assert r["accepted"] == (dt.date(2019, 11, 1) <= day < dt.date(2020, 7, 1))


def test_device_history_job_replay_adds_nothing(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.01"
    table = f"{scratch}/history"
    first = history.device_history_job(spark, path, table)
    n = first.count()
    assert spark.read.parquet(table).count() == n
    history.device_history_job(spark, path, table)
    assert spark.read.parquet(table).count() == n
    months = {r[0] for r in spark.read.parquet(table).select("month").distinct().collect()}
    assert months == {r[0] for r in first.select("month").distinct().collect()}


def test_a_grown_count_takes_the_place_of_the_stored_one(spark, scratch):
    schema = "name string, count int, month int"
    for batch in ([("a", 1, 1), ("b", 2, 1), ("c", 3, 2)], [("a", 5, 1), ("c", 3, 2), ("d", 4, 3)], [("d", 4, 3)]):
        files.append_new(spark.createDataFrame(batch, schema), f"{scratch}/table", ["name"], "month")
    assert spark.read.parquet(f"{scratch}/table").count() == 5
    table = spark.createDataFrame([], schema).schema
    stored = files.read_newest(spark, f"{scratch}/table", table, ["name"], "month").collect()
    assert sorted(tuple(r) for r in stored) == [("a", 5, 1), ("b", 2, 1), ("c", 3, 2), ("d", 4, 3)]


def test_a_second_upsert_keeps_the_first(spark, data_dir, scratch):
    first = history.history_upsert_job(spark, f"{data_dir}/odd", scratch).select("devid", "msgtype", "date")
    second = history.history_upsert_job(spark, f"{data_dir}/sf0.001", scratch)
    assert first.exceptAll(second.select(*first.columns)).count() == 0 and second.count() > first.count()


def test_upsert_is_idempotent_and_replaces(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    root = f"{scratch}/merged"
    merged = history.history_upsert_job(spark, path, root)
    once = sorted(tuple(r) for r in merged.collect())
    stored = spark.read.parquet(files.latest_version(spark, root))
    again = hist_ops.upsert(stored.select("devid", "productkey", "date", "count", "msgtype")
                            .withColumn("update", stored["devid"]),
                            history.history_rows(spark, path))
    assert sorted(tuple(r) for r in again.select(*merged.columns).collect()) == once
    new = Counter()
    for r in rows(history.history_rows(spark, path)):
        new[(r["devid"], r["msgtype"], r["date"])] += r["count"]
    got = {(r[0], r[1], r[2]): r[4] for r in once}
    for k, c in new.items():
        assert got[k] == c


def test_reconcile(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    stored = Counter()
    for r in {tuple(sorted(r.items())) for r in model.read_rows(path, "stat_history")}:
        d = dict(r)
        stored[(d["devid"], d["msgtype"], d["date"])] += d["count"]
    rebuilt = Counter()
    for r in rows(history.history_rows(spark, path)):
        rebuilt[(r["devid"], r["msgtype"], r["date"])] += r["count"]
    common = {k[2] for k in stored} & {k[2] for k in rebuilt}
    keys = {k for k in set(stored) | set(rebuilt) if k[2] in common}
    got = {(r["devid"], r["msgtype"], r["date"]): (r["stored_count"], r["rebuilt_count"], r["diff"])
           for r in rows(history.history_reconcile(spark, path))}
    assert got == {k: (stored[k], rebuilt[k], rebuilt[k] - stored[k]) for k in keys}


def test_monthly_history_write(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    events = model.events_from(model.records(path))
    stats = model.device_stats(events, 12 * model.HOUR, 4 * model.HOUR)
    got = keyed(history.monthly_history_write(spark, path, f"{scratch}/monthly"),
                "window_start", "devid", "msgtype")
    assert set(got) == set(stats)
    for k, m in stats.items():
        day = model.local_date(m["last_arrival_ms"], 0)
        r = got[k]
        assert (r["date"], r["count"], r["month"], r["suffix"]) == \
               (day, m["msg_count"], day.replace(day=1), day.strftime("%y%m"))
    written = spark.read.parquet(f"{scratch}/monthly")
    assert written.count() == len(stats)
    history.monthly_history_write(spark, path, f"{scratch}/monthly")  # a replay adds nothing
    assert spark.read.parquet(f"{scratch}/monthly").count() == len(stats)
    assert {r[0] for r in written.select("month").distinct().collect()} == {r["month"] for r in got.values()}


def test_repeated_message_ids(spark, data_dir):
    from devpulse.plans import ingestion

    path = f"{data_dir}/odd"
    groups = defaultdict(list)
    for r in model.records(path):
        if r["decoded"] and r["deviceId"] is not None and r["messageId"] is not None:
            groups[(r["deviceId"], r["messageId"])].append(r["arrival_ms"])
    exp = {k: (len(v), min(v), max(v)) for k, v in groups.items() if len(v) >= 2}
    got = {(r["device_id"], r["message_id"]): (r["sends"], model.to_ms(r["first_arrival"]),
                                                model.to_ms(r["last_arrival"]))
           for r in rows(ingestion.repeated_message_ids(spark, path))}
    assert got == exp


def test_body_map_repeated_names_and_escapes(spark):
    from devpulse.operators import json_body

    json_body.apply_parse_conf(spark)
    # made-up bodies for the test
    bodies_df = spark.createDataFrame(
        [(1, '{"a": 1, "a": {"b": [2, 1.50]}}'), (2, '{"s": "x\\"y\\u00e9", "n": null, "t": true}'),
         (3, "  "), (4, "[1]"), (5, "{oops")], "seq bigint, body string")
    got = {r.seq: r.members for r in json_body.body_members(bodies_df).collect()}
    assert got[1] == {"a": '{"b":[2,1.5]}'}  # numbers in their compact spelling
    assert got[2] == {"s": '"x\\"yé"', "n": "null", "t": "true"}
    assert got[3] == {} and got[4] is None and got[5] is None
