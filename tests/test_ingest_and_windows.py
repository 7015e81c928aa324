"""Ingestion and window statistics against the brute-force model."""

from collections import Counter, defaultdict

import pytest

from devpulse.plans import ingestion, statistics
from tests import model
from tests.helpers import keyed, ms, rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def truth(data_dir):
    out = {}
    for f in FOLDERS:
        recs = model.records(f"{data_dir}/{f}")
        out[f] = (recs, model.events_from(recs))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_land_events_and_rejects_partition_the_records(spark, data_dir, truth, folder):
    recs, events = truth[folder]
    got = keyed(ingestion.land_events(spark, f"{data_dir}/{folder}"), "topic", "part_no", "msg_offset")
    expected = {(e["topic"], e["part_no"], e["msg_offset"]): e for e in events}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert (g["device_id"], g["product_key"], g["data_type"], g["event_ms"],
                g["payload_bytes"], g["blank_time"]) == \
               (e["device_id"], e["product_key"], e["data_type"], e["event_ms"],
                e["payload_bytes"], e["blank_time"])
    rej = keyed(ingestion.quarantine_rejects(spark, f"{data_dir}/{folder}"), "topic", "part_no", "msg_offset")
    exp_rej = {(r["topic"], r["part_no"], r["msg_offset"]): model.reject_reason(r)
               for r in recs if model.reject_reason(r) is not None}
    assert {k: v["reject_reason"] for k, v in rej.items()} == exp_rej
    assert not set(rej) & set(got)
    assert len(rej) + len(got) == len(recs)


def test_decode_payloads_fields(spark, data_dir, truth):
    recs, _ = truth["odd"]
    got = keyed(ingestion.decode_payloads(spark, f"{data_dir}/odd"), "topic", "part_no", "msg_offset")
    assert len(got) == len(recs)
    for r in recs:
        g = got[(r["topic"], r["part_no"], r["msg_offset"])]
        for f in model.FIELDS + ("decoded", "payload_bytes"):
            assert g[f] == r[f], f


def test_blank_timestamp_audit(spark, data_dir, truth):
    recs, _ = truth["odd"]
    got = keyed(ingestion.blank_timestamp_audit(spark, f"{data_dir}/odd"), "topic", "part_no", "msg_offset")
    exp = {(r["topic"], r["part_no"], r["msg_offset"]) for r in recs
           if r["decoded"] and model.is_blank(r["dateTime"])}
    assert set(got) == exp
    assert "apiKey" not in next(iter(got.values()), {"apiKey": None}) or not got


WINDOWS = [
    (statistics.ten_minute_device_stats, 600_000, 0),
    (statistics.half_day_device_stats, 12 * model.HOUR, 4 * model.HOUR),
    (statistics.local_day_device_stats, model.DAY, 16 * model.HOUR),
    (statistics.eight_hour_device_stats, 8 * model.HOUR, 0),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,size,offset", WINDOWS)
def test_device_stats(spark, data_dir, truth, folder, job, size, offset):
    _, events = truth[folder]
    expected = model.device_stats(events, size, offset)
    got = keyed(job(spark, f"{data_dir}/{folder}"), "window_start", "device_id", "data_type")
    assert set(got) == set(expected)
    for k, m in expected.items():
        g = got[k]
        assert ms(g["window_end"]) == m["window_end_ms"]
        for c in ("product_key", "first_event_ms", "last_arrival_ms", "msg_count", "traffic_bytes"):
            assert g[c] == m[c], (k, c)


def test_half_day_counts_sum_ten_minute_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ten = rows(statistics.ten_minute_device_stats(spark, folder))
    half = keyed(statistics.half_day_device_stats(spark, folder), "window_start", "device_id", "data_type")
    sums = Counter()
    for r in ten:
        s = ms(r["window_start"])
        sums[(s - (s - 4 * model.HOUR) % (12 * model.HOUR), r["device_id"], r["data_type"])] += r["msg_count"]
    assert {k: v["msg_count"] for k, v in half.items()} == dict(sums)


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_window_counts_and_names(spark, data_dir, truth, folder):
    _, events = truth[folder]
    exp = Counter()
    for e in events:
        exp[(e["arrival_ms"] - e["arrival_ms"] % 300_000, e["product_key"])] += 1
    got = keyed(statistics.product_counts_named(spark, f"{data_dir}/{folder}"), "window_start", "product_key")
    assert {k: v["event_count"] for k, v in got.items()} == dict(exp)
    names = {r["product_key"]: r["product_name"] for r in model.read_rows(f"{data_dir}/{folder}", "product_catalog")}
    for (ws, p), g in got.items():
        assert g["product_name"] == names.get(p)


def test_sliding_device_rates(spark, data_dir, truth):
    _, events = truth["odd"]
    exp = defaultdict(lambda: [0, 0])
    for e in events:
        a = e["arrival_ms"]
        top = a - a % 600_000
        for k in range(6):
            s = top - k * 600_000
            if s <= a < s + model.HOUR:
                exp[(s, e["device_id"])][0] += 1
                exp[(s, e["device_id"])][1] += e["payload_bytes"]
    got = keyed(statistics.sliding_device_rates(spark, f"{data_dir}/odd"), "window_start", "device_id")
    assert {k: [v["msg_count"], v["traffic_bytes"]] for k, v in got.items()} == dict(exp)


def test_archive_and_unified_stats(spark, data_dir, truth):
    folder = f"{data_dir}/odd"
    archive = model.read_rows(folder, "message_archive")
    arch_events = []
    for r in archive:
        rec = dict(r, null_value=False, decoded=True)
        if model.reject_reason(rec) is not None:
            continue
        a = model.to_ms(r["arrival_ts"])
        blank = model.is_blank(r["dateTime"])
        arch_events.append({"arrival_ms": a, "seq": r["seq"], "device_id": r["deviceId"],
                            "product_key": r["productKey"], "data_type": r["dataType"],
                            "event_ms": a if blank else model.strict_long(r["dateTime"]),
                            "payload_bytes": r["payload_bytes"]})
    exp = model.device_stats(arch_events, 600_000, 0, order=lambda e: (e["arrival_ms"], e["seq"]))
    got = keyed(statistics.archive_backfill_stats(spark, folder), "window_start", "device_id", "data_type")
    assert set(got) == set(exp)
    for k, m in exp.items():
        assert (got[k]["product_key"], got[k]["first_event_ms"], got[k]["msg_count"]) == \
               (m["product_key"], m["first_event_ms"], m["msg_count"])
    _, live = truth["odd"]
    both = [dict(e, _o=(e["arrival_ms"], 0, e["seq"], "", 0, 0)) for e in arch_events] + \
           [dict(e, _o=(e["arrival_ms"], 1, 0, e["topic"], e["part_no"], e["msg_offset"])) for e in live]
    exp_u = model.device_stats(both, 600_000, 0, order=lambda e: e["_o"])
    got_u = keyed(statistics.unified_ten_minute_stats(spark, folder), "window_start", "device_id", "data_type")
    assert set(got_u) == set(exp_u)
    for k, m in exp_u.items():
        assert (got_u[k]["product_key"], got_u[k]["first_event_ms"], got_u[k]["msg_count"],
                got_u[k]["traffic_bytes"]) == \
               (m["product_key"], m["first_event_ms"], m["msg_count"], m["traffic_bytes"])


def test_tuple_text_and_json_lines(spark, data_dir, truth, scratch):
    import json

    _, events = truth["odd"]
    stats = model.device_stats(events, 600_000)
    folder = f"{data_dir}/odd"
    lines = keyed(statistics.tuple_text_records(spark, folder), "window_start", "device_id", "data_type")
    docs = keyed(statistics.export_json_lines(spark, folder, f"{scratch}/lines"),
                 "window_start", "device_id", "data_type")
    assert set(lines) == set(stats) == set(docs)
    for (ws, dev, typ), m in stats.items():
        assert lines[(ws, dev, typ)]["line"] == "(" + ",".join(
            [dev, m["product_key"], typ] + [str(m[c]) for c in
                                            ("first_event_ms", "last_arrival_ms", "msg_count", "traffic_bytes")]) + ")"
        doc = json.loads(docs[(ws, dev, typ)]["json"])
        assert doc["window_start"] == model.from_ms(ws).strftime("%Y-%m-%d %H:%M:%S")
        assert doc["window_end"] == model.from_ms(m["window_end_ms"]).strftime("%Y-%m-%d %H:%M:%S")
        assert (doc["device_id"], doc["data_type"], doc["product_key"], doc["msg_count"],
                doc["traffic_bytes"]) == (dev, typ, m["product_key"], m["msg_count"], m["traffic_bytes"])
    written = spark.read.text(f"{scratch}/lines").count()
    assert written == len(stats)


def test_late_device_messages(spark, data_dir, truth):
    from devpulse.plans import analytics

    _, events = truth["odd"]
    exp = {(e["topic"], e["part_no"], e["msg_offset"]): e["arrival_ms"] - e["event_ms"] for e in events
           if not e["blank_time"] and e["event_ms"] != 0 and e["arrival_ms"] - e["event_ms"] > 3_600_000}
    got = {(r["topic"], r["part_no"], r["msg_offset"]): r["lag_ms"]
           for r in rows(analytics.late_device_messages(spark, f"{data_dir}/odd"))}
    assert got == exp


def test_copy_removal_by_file_position_equals_shuffle(spark, data_dir):
    from pyspark.sql import functions as F

    from devpulse.sources.payloads import distinct_records, one_copy_per_record, read_payloads

    payloads = read_payloads(spark, f"{data_dir}/odd")
    columns = ["topic", "part_no", "msg_offset", "arrival_ts", F.sha2("value", 256).alias("v")]
    by_position = one_copy_per_record(payloads).select(*columns)
    by_shuffle = distinct_records(payloads.select(*columns))
    assert by_position.count() == by_shuffle.count()
    assert by_position.exceptAll(by_shuffle).count() == 0


def test_jobs_count_each_record_once(spark, data_dir, truth):
    from devpulse.plans import analytics

    recs, events = truth["odd"]
    folder = f"{data_dir}/odd"
    landed = keyed(ingestion.land_events(spark, folder), "topic", "part_no", "msg_offset")
    assert set(landed) == {(e["topic"], e["part_no"], e["msg_offset"]) for e in events}
    decoded = ingestion.decode_payloads(spark, folder)
    assert decoded.count() == len(recs)
    seen = keyed(analytics.device_first_last_seen(spark, folder), "device_id")
    counts = Counter(e["device_id"] for e in events)
    assert {k[0]: v["msg_count"] for k, v in seen.items()} == dict(counts)
