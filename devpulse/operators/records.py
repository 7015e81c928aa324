"""Text renderings of device statistics for topics and files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import utc_datetime_text


def tuple_text(stats: DataFrame) -> DataFrame:
    """The tuple line of each statistic: '(device,product,type,first,last,count,bytes)'.

    Strings are written as they are, without quotes or escaping.
    """
    parts = ["device_id", "product_key", "data_type", "first_event_ms", "last_arrival_ms",
             "msg_count", "traffic_bytes"]
    line = F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in parts]), F.lit(")"))
    return stats.select("window_start", "device_id", "data_type", line.alias("line"))


def json_lines(stats: DataFrame) -> DataFrame:
    """Each statistic as one JSON object, window bounds as 'yyyy-MM-dd HH:mm:ss' UTC text.

    Null values are written as JSON null, never dropped.
    """
    body = F.struct(
        utc_datetime_text("window_start").alias("window_start"),
        utc_datetime_text("window_end").alias("window_end"),
        *[F.col(c) for c in stats.columns if c not in ("window_start", "window_end")],
    )
    return stats.select("window_start", "device_id", "data_type",
                        F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))
