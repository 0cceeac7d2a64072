"""Arithmetic on timezone-naive UTC timestamps (TIMESTAMP_NTZ).

Spark's date_trunc, date_format and unix_micros convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. Nothing in this module depends on that time zone.
"""

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    month,
    pmod,
    substring_index,
    timestamp_micros,
    unix_micros,
    window,
    year,
)

# Half-open interval: [start, end).
TimeRange = tuple[datetime, datetime]

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_SECONDS_PER_UNIT = {
    "second": 1,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": 7 * DAY,
}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
# Five 400-year Gregorian cycles, so the offset preserves month, day and weekday.
_WATERMARK_OFFSET_MICROS = 5 * 146_097 * DAY * MICROS_PER_SECOND


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_utc(dt: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a naive UTC datetime. Naive input is assumed UTC."""
    if isinstance(dt, str):
        dt = datetime.fromisoformat(dt)
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def shift_clamped(dt: datetime, delta: timedelta) -> datetime:
    """Add `delta` to `dt`, clamping the result between datetime.min and datetime.max."""
    return dt + min(max(delta, datetime.min - dt), datetime.max - dt)


def interval_seconds(text: str) -> int:
    """Parse an interval such as '90 minutes' or '1 day' into seconds."""
    match = re.fullmatch(
        rf"([1-9]\d*) ({'|'.join(_SECONDS_PER_UNIT)})s?", text.strip().lower()
    )
    if not match:
        raise ValueError(
            f"'{text}' is no whole number of {'s, '.join(_SECONDS_PER_UNIT)}s"
        )
    return int(match[1]) * _SECONDS_PER_UNIT[match[2]]


def timestamp_lit(dt: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat()}'")


def seconds(count: int) -> Column:
    """Return an interval literal of `count` seconds for timestamp arithmetic."""
    return expr(f"INTERVAL '{count:d}' SECOND")


def in_time_range(
    timestamp: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Return the predicate start <= timestamp < end. A bound of None is ignored."""
    condition = lit(True)
    if start is not None:
        condition &= _to_column(timestamp) >= timestamp_lit(start)
    if end is not None:
        condition &= _to_column(timestamp) < timestamp_lit(end)
    return condition


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = _to_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch."""
    return call_function(
        "div", _to_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND)
    )


def epoch_millis(timestamp: Column | str) -> Column:
    """Return milliseconds since the Unix epoch, rounded toward negative infinity."""
    return floor_div(epoch_micros(timestamp), 1000)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def floor_time(timestamp: Column | str, window_seconds: int) -> Column:
    """Round a timestamp down to the start of its fixed-length window."""
    remainder = pmod(epoch_micros(timestamp), lit(window_seconds * MICROS_PER_SECOND))
    return _to_column(timestamp) - expr(_MICROSECOND) * remainder


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from start to end, rounded toward negative infinity."""
    micros = call_function(
        "div", _to_column(end) - _to_column(start), expr(_MICROSECOND)
    )
    return floor_div(micros, MICROS_PER_SECOND)


def day_of(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date."""
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar month as a yyyyMM integer."""
    return year(day_of(timestamp)) * 100 + month(day_of(timestamp))


def to_year_month(dt: date) -> int:
    """Like month_of, but for a Python date or datetime."""
    return dt.year * 100 + dt.month


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss', dropping fractional seconds."""
    return substring_index(_to_column(timestamp).cast("string"), ".", 1)


def to_watermark_time(timestamp: Column | str) -> Column:
    """Convert a timestamp to an instant suitable for watermarking, shifted 2000 years ahead.

    Spark's initial watermark is 1970, so a new stream would drop earlier events as late even before
    seeing newer data. Due to the shift, watermark 4025-10-27 in progress reports means 2025-10-27.
    """
    return timestamp_micros(epoch_micros(timestamp) + _WATERMARK_OFFSET_MICROS)


def tumbling_window(watermark_time: str, window_seconds: int) -> Column:
    """Return tumbling windows over a to_watermark_time column, aligned with floor_time."""
    duration = f"{window_seconds:d} seconds"
    offset_seconds = _WATERMARK_OFFSET_MICROS // MICROS_PER_SECOND % window_seconds
    return window(watermark_time, duration, duration, f"{offset_seconds} seconds")


def from_watermark_time(watermark_time: Column | str) -> Column:
    """Convert a to_watermark_time value back to the original timestamp."""
    return from_epoch_micros(unix_micros(watermark_time) - _WATERMARK_OFFSET_MICROS)
