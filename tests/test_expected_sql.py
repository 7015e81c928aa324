"""Jobs against the SQL kept beside them that states their result, run by DuckDB."""

import datetime as dt
import math

import duckdb
import pytest

from devpulse.plans import history, ingestion, live, statistics

CASES = [
    (ingestion.dedupe_redeliveries, ingestion.REDELIVERED_RECORDS_SQL),
    (ingestion.partition_ingest_rate, ingestion.PARTITION_MINUTE_RATES_SQL),
    (ingestion.resume_from_offsets, ingestion.PENDING_RECORDS_SQL),
    (ingestion.consumer_lag, ingestion.CONSUMER_LAG_SQL),
    (ingestion.repair_timestamps, ingestion.ARCHIVE_TIME_STATUS_SQL),
    (statistics.archive_backfill_stats, statistics.ARCHIVE_TEN_MINUTE_STATS_SQL),
    (live.kv_state_restore, live.STORE_DUMP_ROWS_SQL),
    (history.history_daily_totals, history.HISTORY_DAILY_TOTALS_SQL),
    (history.history_month_totals, history.HISTORY_MONTH_TOTALS_SQL),
    (history.history_gaps, history.HISTORY_GAPS_SQL),
]
TABLES = ("payloads", "message_archive", "product_catalog", "stat_history", "kv_state", "consumer_offsets")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    cols, expected = _duck(path, sql)
    df = job(spark, path)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(got, key=key) == sorted(expected, key=key)
