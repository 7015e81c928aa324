"""Going on from a store dump, against a row-by-row model and against a run without a stop."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from devpulse.operators import views
from devpulse.plans import live
from devpulse.plans.common import events
from devpulse.sources import broker
from tests import model
from tests.helpers import rows
from tests.test_sinks_and_ingest_options import recording_client


def unpublished(path, size_ms):
    """Events that no window published before the dump has counted, and the dump instant."""
    commits = {(r["topic"], r["part_no"]): r["committed_offset"] for r in model.read_rows(path, "consumer_offsets")
               if r["group_id"] == "iot-stat"}
    dumped = max(model.to_ms(r["dumped_at"]) for r in model.read_rows(path, "kv_state"))
    pending = lambda e: e["msg_offset"] >= commits.get((e["topic"], e["part_no"]), 0)
    return [e for e in model.events_from(model.records(path))
            if pending(e) or e["arrival_ms"] // size_ms * size_ms + size_ms > dumped], dumped


def totals_after(path):
    """(product, device) -> rows (window end, total, last arrival), a stored total first with window end None."""
    events_left, _ = unpublished(path, 600_000)
    stats = model.device_stats(events_left, 600_000)
    per, expires, out = defaultdict(list), {}, defaultdict(list)
    for r in model.read_rows(path, "kv_state"):
        parts = r["key"].split(":", 2)
        if parts[0] == "dayNow" and len(parts) == 3 and (r["ttl_seconds"] == -1 or r["ttl_seconds"] > 0):
            fields = dict(r["fields"])
            out[parts[1], parts[2]].append((None, model.strict_long(fields.get("count")) or 0, model.strict_long(fields.get("processTime"))))
            expires[parts[1], parts[2]] = None if r["ttl_seconds"] == -1 else model.to_ms(r["dumped_at"]) + 1000 * r["ttl_seconds"]
    for (start, device, kind), m in stats.items():
        per[m["product_key"], device].append((start, m["last_arrival_ms"], kind, m))
    for key, own in per.items():
        total, until = (out[key][0][1], expires[key]) if key in expires else (0, 0)
        for start, last, _, m in sorted(own, key=lambda r: r[:3]):
            end = m["window_end_ms"]
            if until is not None and end >= until:
                total = 0
            hour, minute = last // model.HOUR % 24, last // 60_000 % 60
            total = m["msg_count"] + (0 if hour % 12 == 0 and minute < 10 else total)
            until = end + model.DAY
            out[key].append((end, total, last))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_running_totals_go_on(spark, data_dir, folder):
    expected = {key: own[-1][1:] for key, own in totals_after(f"{data_dir}/{folder}").items()}
    got = {(r["product_key"], r["device_id"]): (r["total"], r["last_write_ms"])
           for r in rows(live.restart_running_counts(spark, f"{data_dir}/{folder}"))}
    assert got == expected


@pytest.mark.parametrize("hours", [1, 30])
def test_store_goes_on_from_its_dump(spark, data_dir, scratch, hours):
    path = f"{data_dir}/odd"
    left, dumped = unpublished(path, 600_000)
    now = dumped + hours * model.HOUR
    expected = {r["key"]: (dict(r["fields"]), None if r["ttl_seconds"] == -1 else model.to_ms(r["dumped_at"]) + 1000 * r["ttl_seconds"])
                for r in model.read_rows(path, "kv_state")}
    for (_, device, kind), m in sorted(model.device_stats(left, 600_000).items()):
        if m["window_end_ms"] <= now:
            expected[f"10min:{m['product_key']}:{device}:{kind}"] = ({
                "devId": device, "productKey": m["product_key"], "dataType": kind, "startETime": str(m["first_event_ms"]),
                "processTime": str(m["last_arrival_ms"]), "count": str(m["msg_count"])}, m["window_end_ms"] + 600_000)
    for (product, device), own in totals_after(path).items():
        for end, total, last in own:
            if end is not None and end <= now:
                expected[f"dayNow:{product}:{device}"] = ({"devId": device, "processTime": str(last), "count": str(total)}, end + model.DAY)
    names = {r["product_key"]: r["product_name"] for r in model.read_rows(path, "product_catalog")}
    windows = defaultdict(int)
    for e in unpublished(path, 300_000)[0]:
        windows[e["arrival_ms"] // 300_000 * 300_000 + 300_000, e["product_key"]] += 1
    for (end, product), count in sorted(windows.items()):
        if end <= now:
            fields = {"productKey": product, "event count": str(count), "product name": names.get(product), "lastUpdate": str(end)}
            expected[f"Online:{product}"] = ({k: v for k, v in fields.items() if v is not None}, end + 600_000)
    expected = {k: v for k, v in expected.items() if v[1] is None or v[1] > now}
    store = live.store_restart_job(spark, path, as_of=now, client_factory=recording_client(f"{scratch}/calls"), root=scratch)
    assert {r["key"]: (r["fields"], r["expires_at"] and model.to_ms(r["expires_at"])) for r in rows(store)} == expected
    commits = spark.read.parquet(f"{scratch}/consumer_offsets")
    unread = broker.pending_records(spark.read.parquet(f"{path}/payloads.parquet"), commits)
    assert unread.filter(F.unix_millis("arrival_ts") < now).count() == 0


def test_restart_equals_a_run_without_a_stop(spark, data_dir, scratch):
    """A dump taken from the records read before it, and the rest read after it."""
    path, stop = f"{data_dir}/sf0.01", model.to_ms(model.dt.datetime(2019, 11, 4, 9, 7))
    payloads = spark.read.parquet(f"{path}/payloads.parquet")
    # every partition is read up to the stop, although offsets are not in order of arrival
    (payloads.groupBy("topic", "part_no").agg(F.min(F.when(F.unix_millis("arrival_ts") >= stop, F.col("msg_offset"))).alias("committed_offset"))
     .select(F.lit("iot-stat").alias("group_id"), "topic", "part_no", "committed_offset", F.lit(None).cast("timestamp").alias("commit_ts"),
             F.lit(None).cast("string").alias("metadata")).write.parquet(f"{scratch}/consumer_offsets.parquet"))
    commits = spark.read.parquet(f"{scratch}/consumer_offsets.parquet")
    late = F.unix_millis("arrival_ts") >= stop
    kept = payloads.join(commits, ["topic", "part_no"]).filter(late | (F.col("msg_offset") < F.col("committed_offset"))).select(*payloads.columns)
    gone = payloads.count() - kept.count()  # read before the stop with an offset after the commit: these would count twice
    assert gone < 0.1 * payloads.count()
    kept.write.parquet(f"{scratch}/payloads.parquet")
    spark.read.parquet(f"{path}/product_catalog.parquet").write.parquet(f"{scratch}/product_catalog.parquet")
    dump = live.store_at(spark, events(spark, scratch, before_ms=stop), scratch, stop).select(
        "key", "fields", F.expr(f"(unix_millis(expires_at) - {stop}) / 1000").cast("long").alias("ttl_seconds"),
        F.timestamp_millis(F.lit(stop)).alias("dumped_at"))
    dump.write.parquet(f"{scratch}/kv_state.parquet")
    for hours in (1, 20):
        now = stop + hours * model.HOUR
        store = live.store_restart_job(spark, scratch, as_of=now)
        whole = live.recent_activity_job(spark, scratch, now).unionByName(live.product_liveness_job(spark, scratch, now))
        plain = lambda d: {r["key"]: (r["fields"], views.to_epoch_ms(r["expires_at"])) for r in rows(d)}
        assert plain(store) == plain(whole)
