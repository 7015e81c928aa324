"""Column expressions used across the operators.

All time arithmetic here works on epoch numbers, so results do not depend
on ``spark.sql.session.timeZone``.  Local calendar values (UTC+8 dates and
hours) are computed by shifting epoch milliseconds, never through the
session zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# A device time is blank when it holds only characters up to U+0020
# (space, tab and other control characters), the empty string included.
BLANK_PATTERN = r"\A[\x00-\x20]*\z"
# A strict base-10 integer: optional sign, digits only, no surrounding spaces.
STRICT_LONG_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for a non-null string made only of characters up to U+0020."""
    c = _col(c)
    return c.isNotNull() & c.rlike(BLANK_PATTERN)


def is_strict_long(c) -> Column:
    """True when the string is a signed base-10 integer within 64 bits."""
    c = _col(c)
    return c.rlike(STRICT_LONG_PATTERN) & c.try_cast("bigint").isNotNull()


def parse_strict_long(c) -> Column:
    """The 64-bit value of a strict integer string, else null."""
    c = _col(c)
    return F.when(c.rlike(STRICT_LONG_PATTERN), c.try_cast("bigint"))


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a timestamp, truncated like the JVM clock."""
    return F.unix_millis(_col(ts))


def ts_from_ms(ms) -> Column:
    return F.timestamp_millis(_col(ms))


def window_start_ms(ms, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the half-open tumbling window holding ``ms``.

    Windows are aligned to the epoch plus ``offset_ms``, as Spark's
    ``window(ts, size, size, offset)`` aligns them.
    """
    ms = _col(ms)
    return ms - F.pmod(ms - F.lit(offset_ms), F.lit(size_ms))


def local_date_of_ms(ms, offset_hours: int = 8) -> Column:
    """Calendar date of epoch milliseconds shifted by ``offset_hours``."""
    shifted = _col(ms) + F.lit(offset_hours * HOUR_MS)
    return F.date_from_unix_date(F.floor(shifted / F.lit(DAY_MS)).cast("int"))


def local_date_of_ts(ts, offset_hours: int = 8) -> Column:
    return local_date_of_ms(epoch_ms(ts), offset_hours)


def local_hour_of_ts(ts, offset_hours: int = 8) -> Column:
    shifted = epoch_ms(ts) + F.lit(offset_hours * HOUR_MS)
    return F.pmod(F.floor(shifted / F.lit(HOUR_MS)), F.lit(24)).cast("int")


def time_of_day_text(ts, offset_hours: int = 0) -> Column:
    """'HH:mm:ss' of a timestamp shifted by ``offset_hours``."""
    secs = F.floor((epoch_ms(ts) + F.lit(offset_hours * HOUR_MS)) / F.lit(1000))
    sod = F.pmod(secs, F.lit(86_400))
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(sod / 3600).cast("int"),
        F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )


def utc_datetime_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a timestamp in UTC, whatever the session zone."""
    return F.concat(
        F.date_format(local_date_of_ts(ts, 0), "yyyy-MM-dd"),
        F.lit(" "),
        time_of_day_text(ts, 0),
    )


def arrival_order(*cols: str) -> Column:
    """A struct that orders rows by arrival, ties broken by broker position."""
    names = cols or ("arrival_ts", "topic", "part_no", "msg_offset")
    return F.struct(*[F.col(c) for c in names])


_DURATION = re.compile(r"^\s*(\d+)\s*(ms|milliseconds?|s|seconds?|m|min|minutes?|h|hours?|d|days?)\s*$")
_UNIT_MS = {"ms": 1, "millisecond": 1, "milliseconds": 1, "s": 1000, "second": 1000,
            "seconds": 1000, "m": MINUTE_MS, "min": MINUTE_MS, "minute": MINUTE_MS,
            "minutes": MINUTE_MS, "h": HOUR_MS, "hour": HOUR_MS, "hours": HOUR_MS,
            "d": DAY_MS, "day": DAY_MS, "days": DAY_MS}


def parse_duration_ms(value) -> int:
    """Milliseconds of a duration given as a number of seconds or text like '10 minutes'."""
    if isinstance(value, (int, float)):
        return int(value * 1000)
    m = _DURATION.match(str(value))
    if not m:
        raise ValueError(f"unrecognised duration: {value!r}")
    return int(m.group(1)) * _UNIT_MS[m.group(2)]
