"""History jobs: building, routing, writing and reading the dated history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import history, windows
from devpulse.plans.common import archived_events
from devpulse.plans.statistics import window_stats
from devpulse.session import checkpoint_root, work_dir
from devpulse.sinks import files, jdbc
from devpulse.sources.tables import read_table


def _half_day(spark: SparkSession, folder: str) -> DataFrame:
    return window_stats(spark, folder, "12 hours", "4 hours")


def history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Half-day device statistics as history rows dated at UTC+8."""
    return history.history_rows(_half_day(spark, folder))


def _routed(spark: SparkSession, folder: str, start, end) -> DataFrame:
    return history.route_months(history_rows(spark, folder), start, end)


def route_history_months(spark: SparkSession, folder: str, start=history.DEFAULT_FIRST_DAY, end=history.DEFAULT_END_DAY,
                         strict: bool = False, root: str | None = None) -> DataFrame:
    """History rows with their month and whether the month is accepted.

    All rows go to ``root``/routed and those of other months to ``root``/rejects
    too.  With ``strict``, any such row is an error.
    """
    root = root or work_dir(spark, "history-months")
    routed = _routed(spark, folder, start, end)
    routed.write.mode("overwrite").parquet(f"{root}/routed")
    routed = spark.read.schema(routed.schema).parquet(f"{root}/routed")
    _, rejected = history.split_routed(routed, strict=strict)
    rejected.write.mode("overwrite").parquet(f"{root}/rejects")
    return routed


def accepted_history(spark: SparkSession, folder: str, start=history.DEFAULT_FIRST_DAY,
                     end=history.DEFAULT_END_DAY, strict: bool = False) -> DataFrame:
    """History rows of the accepted months; with ``strict``, any other row is an error."""
    accepted, _ = history.split_routed(_routed(spark, folder, start, end), strict=strict)
    return accepted.select(*history.HISTORY_COLUMNS, "month")


def device_history_job(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Build half-day history, route it to months and append it to the history table.

    Rows that are stored already are skipped, so a replay adds nothing; a count
    that has grown is appended anew, and ``files.read_newest`` returns the last
    one of each (devid, msgtype, date, update).  Returns the accepted rows of this run.
    """
    rows = accepted_history(spark, folder)
    target = table_path or work_dir(spark, "history")
    files.append_new(rows, target, ["devid", "msgtype", "date", "update"], partition_by="month")
    return rows


def monthly_history_write(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Half-day history for per-month tables ('yyMM'), UTC dates, no write time.

    Appends the rows partitioned by month (a month's folder appears on first
    use), skipping rows whose (window_start, devid, msgtype) is stored, so a
    replay adds nothing and later runs never replace earlier rows.
    """
    rows = history.monthly_rows(_half_day(spark, folder))
    target = table_path or work_dir(spark, "monthly-history")
    files.append_new(rows, target, ["window_start", "devid", "msgtype"], partition_by="month")
    return rows


def history_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One total per device, message type and date from stored history."""
    return history.daily_totals(read_table(spark, folder, "stat_history")) \
        .select("devid", "msgtype", "date", "productkey", "count", "rows")


def history_month_totals(spark: SparkSession, folder: str, first_month=None,
                         last_month=None) -> DataFrame:
    """Monthly totals of stored history per product."""
    return history.month_totals(read_table(spark, folder, "stat_history"), first_month, last_month)


def history_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history against history rebuilt from broker records, on common dates."""
    stored = history.daily_totals(read_table(spark, folder, "stat_history"))
    checkpoint_root(spark)
    rebuilt = history_rows(spark, folder).checkpoint()  # read twice: for the common dates and for the totals
    return history.reconcile(stored, rebuilt)


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days with no stored history between a device's first and last stored day."""
    return history.gaps(read_table(spark, folder, "stat_history"))


def history_upsert_job(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Merge new daily history into stored history and publish it as a new version.

    The newest version under ``table_root`` is the stored history; the first
    run starts from the ``stat_history`` table.
    """
    root = table_root or work_dir(spark, "history-merged")
    stored = files.read_latest(spark, root)
    if stored is None:
        stored = history.daily_totals(read_table(spark, folder, "stat_history"))
    return spark.read.parquet(files.write_version(history.upsert(stored, history_rows(spark, folder)), root))


def history_backfill_job(spark: SparkSession, folder: str, start=history.DEFAULT_FIRST_DAY, end=history.DEFAULT_END_DAY,
                         root: str | None = None) -> DataFrame:
    """History rows counted from the message archive for device days that stored history lacks altogether.

    A (devid, msgtype, date) with any stored row, even of one half-day, is left as
    it is.  The rows are appended in one piece to ``root``/history, which extends
    ``stat_history``: a later run with the same root finds their days stored.
    Rows outside the accepted dates go to ``root``/rejects.
    """
    root = root or work_dir(spark, "history-backfill")
    stats = windows.device_stats(archived_events(spark, folder), "12 hours", "4 hours", order=("arrival_ts", "seq"))
    accepted, rejected = history.split_routed(history.route_months(history.history_rows(stats), start, end))
    rejected.select(*history.HISTORY_COLUMNS).write.mode("overwrite").parquet(f"{root}/rejects")
    rows = accepted.select(*history.HISTORY_COLUMNS)
    key = list(history.HISTORY_KEY)
    stored = read_table(spark, folder, "stat_history").select(*key).unionByName(files.read_appended(spark, f"{root}/history", rows.schema).select(*key))
    missing = rows.join(stored, key, "left_anti").select(*rows.columns)
    return spark.read.schema(rows.schema).parquet(files.write_version(missing, f"{root}/history"))


def history_db_append(spark: SparkSession, folder: str, url: str | None = None, table: str = "stat_history",
                      properties: dict | None = None) -> DataFrame:
    """The history table after appending this run's accepted rows to the stored rows.

    With a JDBC ``url`` the rows are appended to ``table`` there, each half-day
    once however often the job runs, and the table is returned as it then
    stands.  A half-day that has grown since gets a further row with the
    increase.  Without a url, the stored rows are those of ``stat_history``.
    """
    rows = accepted_history(spark, folder).drop("month")
    if url:
        jdbc.append_growth(rows, history.HISTORY_ROW_KEY, "count", url, table, properties)
        return spark.read.jdbc(url, table, properties=properties or {})
    stored = read_table(spark, folder, "stat_history").select(
        "devid", "productkey", "date", F.col("count").cast("bigint").alias("count"),
        "msgtype", "update")
    return stored.unionByName(rows.select(*stored.columns))


# SQL (DuckDB dialect, tables as views under their names) stating what the
# stored-history readers return.

HISTORY_DAILY_TOTALS_SQL = """
SELECT devid, msgtype, date, max(productkey) AS productkey,
       sum(count)::BIGINT AS count, count(*)::BIGINT AS rows
FROM (SELECT DISTINCT devid, productkey, date, count, msgtype, "update" FROM stat_history)
GROUP BY devid, msgtype, date
"""

HISTORY_MONTH_TOTALS_SQL = """
SELECT date_trunc('month', date)::DATE AS month, productkey,
       sum(count)::BIGINT AS msg_count, count(DISTINCT devid)::BIGINT AS devices,
       count(*)::BIGINT AS rows
FROM (SELECT DISTINCT devid, productkey, date, count, msgtype, "update" FROM stat_history)
GROUP BY 1, 2
"""

HISTORY_GAPS_SQL = """
WITH days AS (SELECT DISTINCT devid, date FROM stat_history),
spans AS (SELECT devid, min(date) AS first_day, max(date) AS last_day FROM days GROUP BY devid),
inner_days AS (
  SELECT devid, unnest(generate_series(first_day + 1, last_day - 1, INTERVAL 1 DAY))::DATE AS missing_date
  FROM spans WHERE last_day - first_day >= 2)
SELECT i.devid, i.missing_date FROM inner_days i
ANTI JOIN days d ON i.devid = d.devid AND i.missing_date = d.date
"""
