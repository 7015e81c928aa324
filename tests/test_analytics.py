"""Device analytics, rollups, sketches and graph jobs against brute force."""

import math
from collections import Counter, defaultdict

import pytest

from devpulse.plans import analytics, live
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


def by_device(events):
    d = defaultdict(list)
    for e in events:
        d[e["device_id"]].append(e)
    return d


@pytest.mark.parametrize("folder", FOLDERS)
def test_sessions(spark, data_dir, truth, folder):
    gap = 30 * 60_000
    exp = {}
    for dev, evs in by_device(truth[folder][1]).items():
        evs.sort(key=lambda e: e["arrival_ms"])
        cur = None
        for e in evs:
            if cur is None or e["arrival_ms"] - cur["last"] >= gap:
                cur = {"start": e["arrival_ms"], "last": e["arrival_ms"], "n": 0, "b": 0, "t": set()}
                exp[(dev, cur["start"])] = cur
            cur["last"] = e["arrival_ms"]
            cur["n"] += 1
            cur["b"] += e["payload_bytes"]
            cur["t"].add(e["data_type"])
    got = keyed(analytics.device_sessions(spark, f"{data_dir}/{folder}"), "device_id", "session_start")
    assert set(got) == set(exp)
    for k, s in exp.items():
        g = got[k]
        assert (ms(g["session_end"]), g["msg_count"], g["traffic_bytes"], g["data_types"]) == \
               (s["last"] + gap, s["n"], s["b"], len(s["t"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_online_flag_transitions(spark, data_dir, truth, folder):
    recs = [r for r in truth[folder][0] if r["decoded"] and r["deviceId"] is not None
            and r["onLine"] in ("1", "0")]
    per = defaultdict(list)
    for r in recs:
        per[r["deviceId"]].append(r)
    exp = set()
    for dev, rs in per.items():
        rs.sort(key=model.order_key)
        for a, b in zip(rs, rs[1:]):
            if a["onLine"] != b["onLine"]:
                exp.add((dev, b["arrival_ms"], b["part_no"], b["msg_offset"], a["onLine"], b["onLine"]))
    got = {(r["device_id"], ms(r["changed_at"]), r["part_no"], r["msg_offset"], r["from_state"], r["to_state"])
           for r in rows(analytics.online_flag_transitions(spark, f"{data_dir}/{folder}"))}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_per_device_summaries(spark, data_dir, truth, folder):
    path = f"{data_dir}/{folder}"
    events = truth[folder][1]
    devs = by_device(events)
    first_last = keyed(analytics.device_first_last_seen(spark, path), "device_id")
    switch = keyed(analytics.product_switch_devices(spark, path), "device_id")
    lag = keyed(analytics.device_clock_lag(spark, path), "device_id")
    assert set(first_last) == {(d,) for d in devs}
    exp_switch = set()
    for dev, evs in devs.items():
        evs.sort(key=model.order_key)
        g = first_last[(dev,)]
        nonempty = [e for e in evs if e["product_key"] != ""]
        assert (ms(g["first_seen"]), ms(g["last_seen"]), g["msg_count"], g["traffic_bytes"],
                g["last_product"]) == (evs[0]["arrival_ms"], evs[-1]["arrival_ms"], len(evs),
                                       sum(e["payload_bytes"] for e in evs),
                                       nonempty[-1]["product_key"] if nonempty else "")
        products = {e["product_key"] for e in nonempty}
        if len(products) >= 2:
            exp_switch.add((dev,))
            s = switch[(dev,)]
            first = nonempty[0]["product_key"]
            sw = next(e for e in nonempty if e["product_key"] != first)
            assert (s["products"], s["first_product"], s["last_product"], ms(s["switch_time"])) == \
                   (len(products), first, nonempty[-1]["product_key"], sw["arrival_ms"])
        lags = [e["arrival_ms"] - e["event_ms"] for e in evs if not e["blank_time"] and e["event_ms"] != 0]
        if lags:
            L = lag[(dev,)]
            assert (L["n"], L["min_lag_ms"], L["max_lag_ms"]) == (len(lags), min(lags), max(lags))
            assert math.isclose(L["avg_lag_ms"], sum(lags) / len(lags), rel_tol=1e-9, abs_tol=1e-6)
            assert math.isclose(L["off_share"], sum(abs(x) > 3_600_000 for x in lags) / len(lags))
        else:
            assert (dev,) not in lag
    assert set(switch) == exp_switch


def test_type_mix_and_profiles(spark, data_dir, truth):
    path = f"{data_dir}/sf0.01"
    events = truth["sf0.01"][1]
    mix = keyed(analytics.device_type_mix(spark, path), "device_id", "data_type")
    c = Counter((e["device_id"], e["data_type"]) for e in events)
    tot = Counter(e["device_id"] for e in events)
    assert {k: v["msg_count"] for k, v in mix.items()} == dict(c)
    for k, v in mix.items():
        assert math.isclose(v["share"], c[k] / tot[k[0]])
    hourly = keyed(analytics.hourly_product_profile(spark, path), "product_key", "local_hour")
    hc = Counter((e["product_key"], ((e["arrival_ms"] + 8 * model.HOUR) // model.HOUR) % 24) for e in events)
    assert {k: v["msg_count"] for k, v in hourly.items()} == dict(hc)


def test_daily_rollups_and_top_devices(spark, data_dir, truth):
    path = f"{data_dir}/sf0.01"
    events = truth["sf0.01"][1]
    day = lambda e: model.local_date(e["arrival_ms"])
    traffic = keyed(analytics.product_daily_traffic(spark, path), "local_date", "product_key")
    groups = defaultdict(list)
    for e in events:
        groups[(day(e), e["product_key"])].append(e)
    assert set(traffic) == set(groups)
    for k, evs in groups.items():
        assert (traffic[k]["msg_count"], traffic[k]["traffic_bytes"], traffic[k]["devices"]) == \
               (len(evs), sum(e["payload_bytes"] for e in evs), len({e["device_id"] for e in evs}))
    approx = keyed(analytics.distinct_devices_approx(spark, path), "local_date", "product_key")
    assert set(approx) == set(groups)
    for k, evs in groups.items():
        exact = len({e["device_id"] for e in evs})
        est = approx[k]["devices_estimate"]
        assert abs(est - exact) <= 0.05 * exact and (exact > 100 or abs(est - exact) <= 2)
    roll = rows(analytics.message_type_rollup(spark, path))
    exp = Counter()
    for e in events:
        exp[(day(e), e["product_key"], e["data_type"], 2)] += 1
        exp[(day(e), e["product_key"], None, 1)] += 1
        exp[(day(e), None, None, 0)] += 1
    assert {(r["local_date"], r["product_key"], r["data_type"], r["level"]): r["msg_count"] for r in roll} == dict(exp)
    top = rows(analytics.top_devices_by_traffic(spark, path))
    per = defaultdict(Counter)
    for e in events:
        per[day(e)][e["device_id"]] += e["payload_bytes"]
    exp_top = set()
    for d, cnt in per.items():
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        exp_top |= {(d, i + 1, dev, b) for i, (dev, b) in enumerate(ranked)}
    assert {(r["local_date"], r["rank"], r["device_id"], r["traffic_bytes"]) for r in top} == exp_top


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_and_heavy_devices(spark, data_dir, truth, folder):
    path = f"{data_dir}/{folder}"
    events = truth[folder][1]
    sizes = defaultdict(list)
    for e in events:
        sizes[e["data_type"]].append(e["payload_bytes"])
    q = keyed(analytics.payload_size_quantiles(spark, path), "data_type")
    assert set(q) == {(t,) for t in sizes}
    for (t,), r in q.items():
        vals = sizes[t]
        n = len(vals)
        assert r["n"] == n
        for frac, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in vals
            assert sum(x < v for x in vals) <= math.ceil((frac + 0.01) * n)
            assert sum(x <= v for x in vals) >= math.floor((frac - 0.01) * n)
    heavy = keyed(analytics.heavy_devices_approx(spark, path), "device_id")
    n = len(events)
    counts = Counter(e["device_id"] for e in events)
    for dev, c in counts.items():
        if c >= 0.01 * n:
            assert (dev,) in heavy
        if c < 0.005 * n:
            assert (dev,) not in heavy
    for (dev,), r in heavy.items():
        assert abs(r["est_count"] - counts[dev]) <= 0.005 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_sim_device_groups(spark, data_dir, truth, folder):
    recs = [r for r in truth[folder][0] if r["decoded"] and r["deviceId"] and r["simNum"]]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in recs:
        a, b = find(("d", r["deviceId"])), find(("s", r["simNum"]))
        if a != b:
            parent[a] = b
    comps = defaultdict(set)
    for node in list(parent):
        comps[find(node)].add(node)
    exp = {}
    for nodes in comps.values():
        devs = sorted((n[1] for n in nodes if n[0] == "d"), key=lambda s: s.encode("utf-8"))
        sims = [n for n in nodes if n[0] == "s"]
        if len(devs) >= 2:
            for d in devs:
                exp[d] = (devs[0], len(devs), len(sims))
    got = {r["device_id"]: (r["group_id"], r["devices"], r["sims"])
           for r in rows(analytics.sim_device_groups(spark, f"{data_dir}/{folder}"))}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_positions_alarms_and_catalog(spark, data_dir, truth, folder):
    import re
    path = f"{data_dir}/{folder}"
    recs, events = truth[folder]

    def dec(s):
        return float(s) if s is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None

    last = {}
    for r in sorted((r for r in recs if r["decoded"] and r["deviceId"] is not None), key=model.order_key):
        lon, lat = dec(r["longitude"]), dec(r["latitude"])
        if lon is not None and lat is not None and -180 <= lon <= 180 and -90 <= lat <= 90 \
                and not (lon == 0 and lat == 0):
            last[r["deviceId"]] = (lon, lat, r["curMapType"], r["arrival_ms"])
    got = {r["device_id"]: (r["longitude"], r["latitude"], r["map_type"], ms(r["reported_at"]))
           for r in rows(analytics.last_known_position(spark, path))}
    assert got == last
    alarms = Counter((r["deviceId"], r["alarm"], model.local_date(r["arrival_ms"])) for r in recs
                     if r["decoded"] and r["deviceId"] is not None and r["alarm"])
    got_alarms = {(r["device_id"], r["alarm"], r["local_date"]): r["alarms"]
                  for r in rows(analytics.alarm_counts(spark, path))}
    assert got_alarms == dict(alarms)
    catalog = {r["product_key"] for r in model.read_rows(path, "product_catalog")}
    unknown = Counter(e["product_key"] for e in events if e["product_key"] not in catalog)
    got_unknown = {r["product_key"]: r["msg_count"] for r in rows(analytics.unknown_product_messages(spark, path))}
    assert got_unknown == dict(unknown)
    seen = {e["product_key"] for e in events}
    assert {r["product_key"] for r in rows(analytics.catalog_products_unseen(spark, path))} == catalog - seen


def test_silent_devices_and_offline_periods(spark, data_dir, truth):
    path = f"{data_dir}/sf0.01"
    events = truth["sf0.01"][1]
    as_of = max(e["arrival_ms"] for e in events) - 12 * model.HOUR
    last = {}
    for e in events:
        if e["arrival_ms"] <= as_of:
            last[e["device_id"]] = max(last.get(e["device_id"], 0), e["arrival_ms"])
    exp = {d: (t, (as_of - t) // 1000) for d, t in last.items() if t <= as_of - model.DAY}
    got = {r["device_id"]: (ms(r["last_arrival"]), r["silent_seconds"])
           for r in rows(live.silent_devices(spark, path, as_of))}
    assert got == exp
    ends = defaultdict(set)
    for e in events:
        ends[e["product_key"]].add(e["arrival_ms"] - e["arrival_ms"] % 300_000 + 300_000)
    exp_off = set()
    for p, es in ends.items():
        es = sorted(es)
        for a, b in zip(es, es[1:]):
            if b > a + 600_000:
                exp_off.add((p, a + 600_000, b, (b - a - 600_000) // 1000))
    got_off = {(r["product_key"], ms(r["offline_from"]), ms(r["offline_to"]), r["offline_seconds"])
               for r in rows(live.product_offline_periods(spark, path))}
    assert got_off == exp_off


def test_sim_groups_on_a_long_chain(spark):
    from devpulse.operators import graph

    # made-up chain: device i shares a SIM with device i+1, 300 links long
    edges = spark.createDataFrame([(f"d{i:04d}", f"s{i:04d}") for i in range(300)]
                                  + [(f"d{i + 1:04d}", f"s{i:04d}") for i in range(300)],
                                  "device string, sim string")
    got = graph.device_groups(edges).collect()
    assert len(got) == 301
    assert {r.group_id for r in got} == {"d0000"}
    assert {(r.devices, r.sims) for r in got} == {(301, 300)}
