"""Which product and SIM card each device had, and from when to when.

A record that reports no product or SIM leaves the last one in force.  The order
of a device's records decides, and a busy device can send a large part of all
records, so each hour of a device is reduced on its own first: to the values it
ends with, and to its runs of equal values.  Only these few rows meet in the
windows over a whole device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import HOUR_MS, epoch_ms, window_start_ms
from devpulse.operators.windows import BROKER_ORDER

VALUES = ("product_key", "sim_num")


def assignment_periods(records: DataFrame) -> DataFrame:
    """Periods of each device with the same product and SIM.

    ``records`` has the broker columns, ``device_id``, ``product_key`` and
    ``sim_num``, one row for each record.  Null and empty values report nothing.
    ``valid_to`` is null for a device's last period.
    """
    hour = ["device_id", "_hour"]
    in_hour = Window.partitionBy(*hour).orderBy(*BROKER_ORDER)
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reported = records.withColumns({"_hour": window_start_ms(epoch_ms("arrival_ts"), HOUR_MS),
                                    **{v: F.when(F.col(v) != "", F.col(v)) for v in VALUES}})
    local = reported.withColumns({v: F.last(v, ignorenulls=True).over(so_far) for v in VALUES})
    runs = _runs(local, in_hour, hour).withColumn("_order", F.struct(*BROKER_ORDER))

    # runs that begin before the hour's first report take the value in force, and may then equal the run before
    by_device = Window.partitionBy("device_id").orderBy("_order")
    in_force = by_device.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = runs.withColumns({v: F.last(v, ignorenulls=True).over(in_force) for v in VALUES})
    periods = _runs(carried, by_device, ["device_id"])
    return periods.select(
        "device_id", F.row_number().over(Window.partitionBy("device_id").orderBy("_order")).cast("long").alias("period_no"), *VALUES,
        F.col("arrival_ts").alias("valid_from"),
        F.lead("arrival_ts").over(Window.partitionBy("device_id").orderBy("_order")).alias("valid_to"), "records")


def _runs(rows: DataFrame, order, key: list[str]) -> DataFrame:
    """One row for each unbroken run of equal values: its first row, with the records of all."""
    same = [F.col(v).eqNullSafe(F.lag(v).over(order)) for v in VALUES]
    counted = rows if "records" in rows.columns else rows.withColumn("records", F.lit(1).cast("long"))
    begins = (F.row_number().over(order) == 1) | ~(same[0] & same[1])
    numbered = counted.withColumn("_begins", begins.cast("int")).withColumn(
        "_run", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    first = F.min_by(F.struct(*BROKER_ORDER), F.struct(*BROKER_ORDER))
    runs = numbered.groupBy(*key, *VALUES, "_run").agg(first.alias("_order"), F.sum("records").alias("records"))
    return runs.select("*", "_order.*").drop("_run")
