"""UTC time buckets and the text forms of windows.

Buckets are computed on microseconds since the epoch, so they are exact and never depend on the
session time zone: an hour, day or week always starts on a UTC boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US
# 1970-01-01 was a Thursday; weeks start on Monday, four days later.
WEEK_ORIGIN_US = 4 * DAY_US

PERIODS = {"minute": MINUTE_US, "hour": HOUR_US, "day": DAY_US, "week": WEEK_US}

# Window bounds in keys: UTC, millisecond precision, literal Z.
KEY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# Event times in encoded records: UTC, all six microsecond digits, literal Z.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def period_length_us(period: str) -> int:
    """Length in microseconds of a named period (minute, hour, day, week)."""
    try:
        return PERIODS[period]
    except KeyError:
        raise ValueError(f"unknown period {period!r}; expected one of {sorted(PERIODS)}") from None


def period_origin_us(period: str) -> int:
    return WEEK_ORIGIN_US if period == "week" else 0


def floor_time(ts: Column, length_us: int, origin_us: int = 0) -> Column:
    """Start of the ``length_us`` bucket, aligned to ``origin_us``, that holds ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us - F.lit(origin_us), F.lit(length_us)))


def floor_period(ts: Column, period: str) -> Column:
    """Start of the UTC minute, hour, day or Monday-based week holding ``ts``."""
    return floor_time(ts, period_length_us(period), period_origin_us(period))


def add_micros(ts: Column, us: int | Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + us)


def hour_bounds(ts: Column) -> tuple[Column, Column]:
    """The UTC hour holding ``ts``, as (start, start + 1 hour)."""
    start = floor_period(ts, "hour")
    return start, add_micros(start, HOUR_US)


def utc_text(ts: Column, pattern: str) -> Column:
    """``ts`` rendered in UTC with a datetime ``pattern``, whatever the session time zone."""
    seconds = (F.unix_micros(ts).cast("decimal(20, 0)") / F.lit(1_000_000)).cast("decimal(18, 6)")
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.date_format(wall, pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def window_key(start: Column, end: Column) -> Column:
    """``<start>-<end>``, both as UTC ISO text with milliseconds."""
    return F.concat(utc_text(start, KEY_TIME_FORMAT), F.lit("-"), utc_text(end, KEY_TIME_FORMAT))


def board_key(start: Column, end: Column) -> Column:
    """``hourly::<start>::<end>``, both as UTC ISO text with milliseconds."""
    return F.concat(F.lit("hourly::"), utc_text(start, KEY_TIME_FORMAT), F.lit("::"),
                    utc_text(end, KEY_TIME_FORMAT))


def event_time_text(ts: Column) -> Column:
    """RFC 3339 text of ``ts`` in UTC with all microsecond digits."""
    return utc_text(ts, EVENT_TIME_FORMAT)
