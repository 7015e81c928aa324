"""Physical plans: shuffles, broadcasts and what reaches the Parquet scan."""

import datetime as dt


from devpulse.operators import history
from devpulse.plans import history as history_jobs
from devpulse.plans import live, statistics


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ten_minute_stats_collapse_copies_and_groups_map_side(spark, data_dir):
    text = plan_text(statistics.ten_minute_device_stats(spark, f"{data_dir}/sf0.01"))
    # one shuffle drops copies (after a map-side distinct), one aggregates the windows
    assert text.count("Exchange hashpartitioning") == 2
    assert "partial_min_by" in text
    assert text.count("HashAggregate(keys=[") >= 2
    assert "ReadSchema: struct<topic:string,part_no:int,msg_offset:bigint,arrival_ts:timestamp,value:binary>" in text


def test_long_windows_pre_aggregate_before_the_group_shuffle(spark, data_dir):
    text = plan_text(statistics.half_day_device_stats(spark, f"{data_dir}/sf0.01"))
    assert text.count("Exchange hashpartitioning") == 2
    assert "partial_min_by" in text


def test_catalog_lookup_is_a_broadcast_join(spark, data_dir):
    text = plan_text(statistics.product_counts_named(spark, f"{data_dir}/sf0.01"))
    assert "BroadcastHashJoin" in text


def test_snapshot_pushes_its_arrival_range_into_the_scan(spark, data_dir):
    as_of = "2019-11-05T13:17:00"
    text = plan_text(live.latest_device_snapshot(spark, f"{data_dir}/sf0.01", as_of))
    pushed = text[text.index("PushedFilters"):].split("]", 1)[0]
    assert "GreaterThan(arrival_ts" in pushed and "LessThanOrEqual(arrival_ts" in pushed


def test_month_reads_prune_partitions(spark, data_dir, scratch):
    table = f"{scratch}/history"
    history_jobs.device_history_job(spark, f"{data_dir}/sf0.01", table)
    stored = spark.read.parquet(table)
    totals = history.month_totals(stored, dt.date(2019, 11, 1), dt.date(2019, 11, 1))
    text = plan_text(totals)
    part = text[text.index("PartitionFilters"):].split("]", 1)[0]
    assert "month" in part
    months = {r.month for r in totals.select("month").distinct().collect()}
    assert months <= {dt.date(2019, 11, 1)}


def test_top_devices_limit_each_day_before_the_shuffle(spark, data_dir):
    from devpulse.plans import analytics

    text = plan_text(analytics.top_devices_by_traffic(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in text and "Partial" in text
