"""Time expressions for ``timestamp_ntz`` values interpreted as UTC.

All of them are independent of the session time zone. ``date_trunc``, ``date_format`` and casts to
``timestamp`` are not: they shift timestamps that fall in that zone's daylight saving gap.
"""

from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from appvitals.clock import EPOCH, MICROSECOND, QUARTER_HOUR
from appvitals.functions.columns import ColumnOrName, as_column


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for time windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal, independent of the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def shift_time(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Add ``offset``, which may be negative, to a timestamp."""
    return as_column(timestamp) + F.lit(offset)


def steps_between(start: ColumnOrName, end: ColumnOrName, step: timedelta) -> Column:
    """Return the number of whole ``step`` intervals from ``start`` to ``end``."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(step))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return steps_between(start, end, MICROSECOND) / 1e6


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return steps_between(time_literal(EPOCH), timestamp, MICROSECOND)


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware ``timestamp``, as required for watermarks."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return time_literal(EPOCH) + F.unix_micros(instant) * F.lit(MICROSECOND)


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to a ``timestamp_ntz`` at the start of that day."""
    return as_column(day).cast("timestamp_ntz")


def time_bucket(timestamp: ColumnOrName, width: timedelta = QUARTER_HOUR) -> Column:
    """Return the start of the epoch-aligned bucket. As with any time window, rows with a null timestamp are dropped."""
    return F.window(timestamp, format_interval(width))["start"]


def next_boundary(timestamp: ColumnOrName, width: timedelta = QUARTER_HOUR) -> Column:
    """Return the first bucket boundary at or after the timestamp. Rows with a null timestamp are dropped."""
    offset_window_end = F.window(
        timestamp, format_interval(width), startTime=format_interval(MICROSECOND)
    )["end"]
    return shift_time(offset_window_end, -MICROSECOND)


def format_time(
    timestamp: ColumnOrName, style: Literal["date", "clock", "minute"]
) -> Column:
    """Format a timestamp as ``2024-03-31`` (date), ``10:45`` (clock) or ``2024-03-31 10:45`` (minute)."""
    if style == "date":
        return as_column(timestamp).cast("date").cast("string")
    if style == "clock":
        return F.format_string("%02d:%02d", F.hour(timestamp), F.minute(timestamp))
    if style == "minute":
        return F.concat(
            format_time(timestamp, "date"), F.lit(" "), format_time(timestamp, "clock")
        )
    raise ValueError(f"unknown time style {style!r}")
