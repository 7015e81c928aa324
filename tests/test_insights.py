"""Rate anomalies, forecasts, activity clusters and silence prediction."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from devpulse.operators import insights
from devpulse.plans import analytics
from devpulse.plans.common import events as load_events
from tests import model
from tests.helpers import ms, rows


@pytest.fixture(scope="module")
def evs(data_dir):
    return model.events_from(model.records(f"{data_dir}/sf0.01"))


def test_rate_anomalies_match_brute_force(spark, data_dir, evs):
    hours = defaultdict(Counter)
    for e in evs:
        hours[e["device_id"]][e["arrival_ms"] // model.HOUR * model.HOUR] += 1
    expected = set()
    for dev, c in hours.items():
        lo, hi = min(c), max(c)
        grid = {h: c.get(h, 0) for h in range(lo, hi + 1, model.HOUR)}
        by_hod = defaultdict(list)
        for h, n in grid.items():
            by_hod[((h + 8 * model.HOUR) // model.HOUR) % 24].append((h, n))
        for hod, items in by_hod.items():
            for h, n in items:
                others = [m for h2, m in items if h2 != h]
                if len(others) < 4:
                    continue
                mean = sum(others) / len(others)
                var = sum((m - mean) ** 2 for m in others) / (len(others) - 1)
                score = (n - mean) / max(math.sqrt(max(var, 0)), 1.0)
                if abs(score) > 2.5:
                    expected.add((dev, h))
    got = {(r["device_id"], ms(r["hour_start"])) for r in rows(analytics.message_rate_anomalies(
        spark, f"{data_dir}/sf0.01", threshold=2.5))}
    assert got == expected
    assert expected  # the threshold leaves something to check


def test_traffic_forecast_is_the_least_squares_line(spark, data_dir, evs):
    path = f"{data_dir}/sf0.01"
    lo = min(e["arrival_ms"] for e in evs) + 8 * model.HOUR
    hi = max(e["arrival_ms"] for e in evs) + 8 * model.HOUR
    first, last = -(-lo // model.DAY), (hi + 1) // model.DAY - 1
    target = last + 1
    series = defaultdict(Counter)
    for e in evs:
        d = (e["arrival_ms"] + 8 * model.HOUR) // model.DAY
        if first <= d <= last:
            series[e["product_key"]][d] += e["payload_bytes"]
    got = {r["product_key"]: r for r in rows(analytics.traffic_forecast(spark, path))}
    known = sorted({d for days in series.values() for d in days if d > target - 8})
    for p, days in series.items():
        if not any(d in days for d in known):
            continue
        pts = [(d - target, days[d]) for d in known]  # a day without messages counts as zero
        x = np.array([a for a, _ in pts], float)
        y = np.array([b for _, b in pts], float)
        if len(pts) >= 2 and np.ptp(x) > 0:
            slope, intercept = np.polyfit(x, y, 1)
        else:
            intercept = y.mean()
        assert math.isclose(got[p]["bytes_forecast"], max(intercept, 0.0), rel_tol=1e-6, abs_tol=1e-6)
        assert got[p]["bytes_days"] == len(pts)


def test_forecast_of_a_product_silent_for_most_of_the_week(spark):
    days = [("busy", d, 10 * d) for d in range(1, 8)] + [("silent", 1, 70)]
    series = spark.createDataFrame(days, "product_key string, day long, messages long")
    got = {r.product_key: r.messages_forecast for r in insights.linear_forecast(series, 8, "messages").collect()}
    assert got["busy"] == pytest.approx(80) and got["silent"] == 0


def test_clusters_assign_each_device_to_its_nearest_centre(spark, data_dir):
    out = rows(analytics.device_activity_clusters(spark, f"{data_dir}/sf0.01", k=4))
    pts = np.array([r["scaled"] for r in out])
    labels = np.array([r["cluster"] for r in out])
    assert len({r["device_id"] for r in out}) == len(out)
    centres = np.array([pts[labels == c].mean(axis=0) for c in sorted(set(labels))])
    nearest = np.argmin(((pts[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
    # k-means converges to a fixed point: members sit closest to their own centre
    assert (np.array(sorted(set(labels)))[nearest] == labels).mean() >= 0.95


def test_silence_prediction_beats_the_base_rate_on_held_out_days(spark, data_dir):
    ev = load_events(spark, f"{data_dir}/sf0.1")
    first, last = insights.full_days(ev)
    feats = insights.silence_features(ev, first, last).filter(F.col("label").isNotNull())
    cut = last - 3
    _, fitted = insights.silence_scores(ev, train_until=cut)
    held = fitted.transform(feats.filter(F.col("day") > cut)).select(
        "label", F.col("prediction")).collect()
    labels = np.array([r.label for r in held])
    preds = np.array([r.prediction for r in held])
    base = max(labels.mean(), 1 - labels.mean())
    assert len(held) > 100
    assert (labels == preds).mean() >= base
    scores = rows(analytics.silence_prediction(spark, f"{data_dir}/sf0.01"))
    assert all(0.0 <= r["silence_probability"] <= 1.0 for r in scores)
