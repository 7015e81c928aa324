"""Column expressions shared by the operators."""

from devpulse.functions.columns import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    arrival_order,
    epoch_ms,
    is_blank,
    is_strict_long,
    local_date_of_ms,
    local_date_of_ts,
    local_hour_of_ts,
    parse_duration_ms,
    parse_strict_long,
    time_of_day_text,
    ts_from_ms,
    utc_datetime_text,
    window_start_ms,
)

__all__ = [
    "DAY_MS", "HOUR_MS", "MINUTE_MS", "arrival_order", "epoch_ms", "is_blank", "is_strict_long",
    "local_date_of_ms", "local_date_of_ts", "local_hour_of_ts", "parse_duration_ms",
    "parse_strict_long", "time_of_day_text", "ts_from_ms", "utc_datetime_text", "window_start_ms",
]
