"""Properties: results do not depend on input order or partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from devpulse.operators import views, windows
from tests import model
from tests.helpers import keyed

BASE = 1_572_566_400_000  # 2019-11-01 00:00 UTC

# made-up events: few devices, products and types, arrivals with deliberate ties
event = st.tuples(
    st.integers(0, 3 * 3_600_000 // 1000).map(lambda s: BASE + s * 1000),   # arrival ms, whole seconds
    st.sampled_from(["d1", "d2", "D1", "d1 "]),
    st.sampled_from(["", "pA", "pB"]),
    st.sampled_from(["gps", "GPS", "alarm"]),
    st.one_of(st.just(0), st.integers(-5, 2_000_000_000_000)),
    st.integers(1, 500),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=40), st.integers(1, 6))
def test_stats_and_totals_ignore_partitioning(spark, rows, parts):
    data = [("t", i % 3, i, dt.datetime.fromtimestamp(a / 1000, dt.timezone.utc), d, p, ty, e, b, False)
            for i, (a, d, p, ty, e, b) in enumerate(rows)]
    schema = ("topic string, part_no int, msg_offset bigint, arrival_ts timestamp, device_id string, "
              "product_key string, data_type string, event_ms bigint, payload_bytes bigint, blank_time boolean")
    events = spark.createDataFrame(data, schema)
    shuffled = events.repartition(parts).sortWithinPartitions("msg_offset", ascending=False)
    expected_rows = [{"topic": "t", "part_no": r[1], "msg_offset": r[2], "arrival_ms": a,
                      "device_id": r[4], "product_key": r[5], "data_type": r[6], "event_ms": r[7],
                      "payload_bytes": r[8]} for r, (a, *_rest) in zip(data, rows)]
    expected = model.device_stats(expected_rows, 600_000)
    running = model.legacy_running(expected)
    for frame in (events, shuffled):
        stats = windows.device_stats(frame, "10 minutes")
        got = keyed(stats, "window_start", "device_id", "data_type")
        assert set(got) == set(expected)
        for k, m in expected.items():
            assert (got[k]["product_key"], got[k]["first_event_ms"], got[k]["msg_count"],
                    got[k]["traffic_bytes"]) == (m["product_key"], m["first_event_ms"], m["msg_count"],
                                                 m["traffic_bytes"])
        totals = keyed(views.running_counts_legacy(stats), "window_start", "device_id", "data_type")
        assert {k: v["total"] for k, v in totals.items()} == running
