"""Learned views of device behaviour: rate anomalies, forecasts, profiles, silences.

Everything is computed from hourly or daily aggregates of the events, which
are small next to the events themselves (at most 24 rows per device and
day), with DataFrame aggregations, window functions over those aggregates,
and Spark MLlib estimators.  Nothing is collected to the driver except model
coefficients and cluster centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import DAY_MS, HOUR_MS, epoch_ms, local_date_of_ms, ts_from_ms
from devpulse.session import checkpoint_root


def hourly_counts(events: DataFrame, zone_hours: int = 8) -> DataFrame:
    """Messages per device and arrival hour, zero hours included.

    Zero rows fill each device's hours between its first and last active
    hour; a device has at most one row per hour of the span.
    """
    per_hour = (events.select("device_id", (F.floor(epoch_ms("arrival_ts") / HOUR_MS) * HOUR_MS).alias("_h"))
                .groupBy("device_id", "_h").agg(F.count(F.lit(1)).alias("msg_count")))
    span = per_hour.groupBy("device_id").agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
    grid = span.select("device_id", F.explode(F.sequence("_lo", "_hi", F.lit(HOUR_MS))).alias("_h"))
    full = grid.join(per_hour, ["device_id", "_h"], "left").fillna(0, ["msg_count"])
    shifted = F.col("_h") + F.lit(zone_hours * HOUR_MS)
    return full.select(
        "device_id", ts_from_ms("_h").alias("hour_start"),
        F.pmod(F.floor(shifted / HOUR_MS), F.lit(24)).cast("int").alias("local_hour"),
        local_date_of_ms(F.col("_h"), zone_hours).alias("local_date"),
        "msg_count")


def rate_anomalies(events: DataFrame, threshold: float = 4.0, min_days: int = 4,
                   zone_hours: int = 8) -> DataFrame:
    """Device hours whose count departs from the device's rate at that hour of day.

    The expected rate of an hour is the mean count of the same device and
    local hour on the other days (leave one out), with their standard
    deviation; an hour is flagged when |count - mean| exceeds ``threshold``
    times max(stddev, 1) and at least ``min_days`` other days exist.
    """
    hours = hourly_counts(events, zone_hours)
    w = Window.partitionBy("device_id", "local_hour")
    n = F.count(F.lit(1)).over(w)
    s = F.sum("msg_count").over(w)
    q = F.sum(F.col("msg_count") * F.col("msg_count")).over(w)
    stats = hours.select("*", n.alias("_n"), s.alias("_s"), q.alias("_q"))
    others = F.col("_n") - 1
    mean = (F.col("_s") - F.col("msg_count")) / others
    var = ((F.col("_q") - F.col("msg_count") * F.col("msg_count")) - others * mean * mean) / (others - 1)
    scored = (stats.filter(others >= min_days)
              .select("device_id", "hour_start", "local_hour", "msg_count",
                      mean.alias("expected"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev")))
    scored = scored.withColumn("score", (F.col("msg_count") - F.col("expected"))
                               / F.greatest(F.col("stddev"), F.lit(1.0)))
    return (scored.filter(F.abs("score") > threshold)
            .withColumn("direction", F.when(F.col("score") > 0, "high").otherwise("low")))


def full_days(events: DataFrame, zone_hours: int = 8) -> tuple[int, int]:
    """First and last local day number wholly inside the arrival span."""
    row = events.agg(F.min(epoch_ms("arrival_ts")), F.max(epoch_ms("arrival_ts"))).first()
    lo, hi = row[0], row[1]
    if lo is None:
        return 0, -1
    shift = zone_hours * HOUR_MS
    first = -(-(lo + shift) // DAY_MS)          # first local midnight at or after the start
    last = (hi + shift + 1) // DAY_MS - 1       # last day ending at or before the end
    return first, last


def daily_product_series(events: DataFrame, history: DataFrame | None, first_day: int,
                         last_day: int, zone_hours: int = 8) -> DataFrame:
    """Messages and bytes per product and full local day.

    Days covered by the events use them; earlier days fall back to the
    stored history's message counts (rows equal in all columns once).
    """
    day_no = F.floor((epoch_ms("arrival_ts") + F.lit(zone_hours * HOUR_MS)) / DAY_MS).cast("long")
    live = (events.select("product_key", "payload_bytes", day_no.alias("day"))
            .filter(F.col("day").between(first_day, last_day))
            .groupBy("product_key", "day")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("payload_bytes").alias("bytes")))
    if history is None:
        return live
    stored = (history.select("devid", "productkey", "date", "count", "msgtype", "update").distinct()
              .select(F.col("productkey").alias("product_key"),
                      F.unix_date("date").cast("long").alias("day"), "count")
              .filter(F.col("day") < first_day)
              .groupBy("product_key", "day")
              .agg(F.sum("count").cast("long").alias("messages"), F.lit(None).cast("long").alias("bytes")))
    return live.unionByName(stored)


def linear_forecast(series: DataFrame, target_day: int, value: str, last_n: int = 7) -> DataFrame:
    """Least-squares line over each product's last ``last_n`` days, read at ``target_day``.

    A day that has values of other products only counts as zero; a day without
    any value is unknown and left out.  Falls back to the mean with fewer than
    two days; never below zero.
    """
    recent = series.filter(F.col(value).isNotNull() & (F.col("day") > target_day - 1 - last_n))
    days = [r[0] - target_day for r in recent.select("day").distinct().collect()]  # last_n at most
    n, sx, sxx = max(len(days), 1), sum(days), sum(d * d for d in days)
    x, y = F.col("day") - F.lit(target_day), F.col(value).cast("double")
    sums = recent.groupBy("product_key").agg(F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
    spread = n * sxx - sx * sx
    slope = (n * F.col("sxy") - sx * F.col("sy")) / spread if spread else F.lit(0.0)
    return sums.select("product_key", F.greatest((F.col("sy") - slope * sx) / n, F.lit(0.0)).alias(f"{value}_forecast"),
                       F.lit(len(days)).cast("long").alias(f"{value}_days"))


def traffic_forecast(events: DataFrame, history: DataFrame | None = None, last_n: int = 7,
                     zone_hours: int = 8, arrivals: DataFrame | None = None) -> DataFrame:
    """Forecast messages and bytes per product for the local day after the last full day.

    ``arrivals`` may give the span of ``arrival_ts`` where that is cheaper than from the events.
    """
    checkpoint_root(events.sparkSession)
    first, last = full_days(events if arrivals is None else arrivals, zone_hours)
    series = daily_product_series(events, history, first, last, zone_hours).checkpoint()
    target = last + 1
    msgs = linear_forecast(series, target, "messages", last_n)
    byts = linear_forecast(series, target, "bytes", last_n)
    return (msgs.join(byts, "product_key", "full_outer")
            .select("product_key", F.date_from_unix_date(F.lit(target).cast("int")).alias("forecast_date"),
                    "messages_forecast", "bytes_forecast", "messages_days", "bytes_days"))


def device_profiles(events: DataFrame, zone_hours: int = 8) -> DataFrame:
    """Per device: message rate, type spread, hour-of-day shape and clock behaviour."""
    arrival = epoch_ms("arrival_ts")
    local_hour = F.pmod(F.floor((arrival + F.lit(zone_hours * HOUR_MS)) / HOUR_MS), F.lit(24))
    quarter = F.floor(local_hour / 6)
    lag = F.try_subtract(arrival, F.col("event_ms"))
    measured = ~F.col("blank_time") & (F.col("event_ms") != 0)
    base = events.select("device_id", "data_type", arrival.alias("_t"), quarter.alias("_q"),
                         F.col("blank_time").cast("double").alias("_blank"),
                         F.when(measured, (F.abs(lag) > HOUR_MS).cast("double")).alias("_off"))
    per_type = base.groupBy("device_id", "data_type").agg(F.count(F.lit(1)).alias("_n"))
    spread = (per_type.groupBy("device_id")
              .agg(F.count(F.lit(1)).alias("types"),
                   (F.max("_n") / F.sum("_n")).alias("top_type_share")))
    prof = base.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("messages"),
        ((F.max("_t") - F.min("_t")) / HOUR_MS + 1).alias("_span_h"),
        *[F.avg((F.col("_q") == i).cast("double")).alias(f"share_q{i}") for i in range(4)],
        F.avg("_blank").alias("blank_share"),
        F.coalesce(F.avg("_off"), F.lit(0.0)).alias("off_clock_share"))
    prof = prof.withColumn("log_rate", F.log1p(F.col("messages") / F.col("_span_h"))).drop("_span_h")
    return prof.join(spread, "device_id")


PROFILE_FEATURES = ("log_rate", "types", "top_type_share", "share_q0", "share_q1", "share_q2",
                    "share_q3", "blank_share", "off_clock_share")


def activity_clusters(events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each device to one of ``k`` activity profiles (k-means on scaled features)."""
    checkpoint_root(events.sparkSession)
    prof = device_profiles(events).checkpoint()  # every fitting pass reads it
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipe.fit(prof)
    out = model.transform(prof)
    return out.select("device_id", F.col("cluster").cast("int").alias("cluster"),
                      *PROFILE_FEATURES, vector_to_array("_x").alias("scaled"))


def device_days(events: DataFrame, last_day: int, zone_hours: int = 8) -> DataFrame:
    """One row per device and local day from its first active day to ``last_day``.

    Silent days are rows with no messages; at most one row per device and
    day of the span.
    """
    day_no = F.floor((epoch_ms("arrival_ts") + F.lit(zone_hours * HOUR_MS)) / DAY_MS).cast("long")
    active = (events.select("device_id", day_no.alias("day"),
                            F.floor(epoch_ms("arrival_ts") / HOUR_MS).alias("_h"))
              .groupBy("device_id", "day")
              .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("_h").alias("active_hours")))
    span = active.groupBy("device_id").agg(F.min("day").alias("_lo"))
    grid = (span.filter(F.col("_lo") <= last_day)
            .select("device_id", F.explode(F.sequence("_lo", F.lit(last_day).cast("long"))).alias("day")))
    return grid.join(active, ["device_id", "day"], "left").fillna(0, ["messages", "active_hours"])


SILENCE_FEATURES = ("log_messages", "active_hours", "silent_today", "log_mean_before",
                    "silent_share_before", "days_known")


def silence_features(events: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Features of each device day and whether the device was silent the next day."""
    days = device_days(events, last_day).filter(F.col("day") >= first_day)
    w = Window.partitionBy("device_id").orderBy("day")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    feats = days.select(
        "device_id", "day",
        F.log1p("messages").alias("log_messages"),
        F.col("active_hours").cast("double").alias("active_hours"),
        (F.col("messages") == 0).cast("double").alias("silent_today"),
        F.log1p(F.coalesce(F.avg("messages").over(before), F.lit(0.0))).alias("log_mean_before"),
        F.coalesce(F.avg((F.col("messages") == 0).cast("double")).over(before), F.lit(0.0))
        .alias("silent_share_before"),
        (F.row_number().over(w) - 1).cast("double").alias("days_known"),
        F.lead("messages").over(w).alias("_next"))
    # rows run to the last full day, so only that day's label is unknown
    label = F.when(F.col("_next").isNotNull(), (F.col("_next") == 0).cast("double"))
    return feats.withColumn("label", label).drop("_next")


def silence_scores(events: DataFrame, train_until: int | None = None) -> tuple[DataFrame, object]:
    """Probability that each device is silent on the day after the last full day.

    Trained with logistic regression on device days whose next day is
    known; returns (scores, fitted pipeline).
    """
    first, last = full_days(events)
    if last <= first:
        # fewer than two whole local days: no day has a known next day to learn from
        empty = events.sparkSession.createDataFrame(
            [], "device_id string, for_date date, silence_probability double")
        return empty, None
    checkpoint_root(events.sparkSession)
    feats = silence_features(events, first, last).checkpoint()  # every fitting pass reads it
    train = feats.filter(F.col("label").isNotNull())
    if train_until is not None:
        train = train.filter(F.col("day") <= train_until)
    latest = feats.filter(F.col("day") == last)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(SILENCE_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipe.fit(train)
    scored = model.transform(latest).select(
        "device_id", F.date_from_unix_date((F.col("day") + 1).cast("int")).alias("for_date"),
        vector_to_array("probability")[1].alias("silence_probability"))
    return scored, model
