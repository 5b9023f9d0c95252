"""Time arithmetic on epoch milliseconds, in UTC."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NO_DELAY = timedelta(0)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def millis(length: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return length // MILLISECOND


def to_epoch_ms(timestamp: datetime) -> int:
    """Convert a datetime to epoch milliseconds. The datetime must be timezone-aware."""
    return millis(timestamp - EPOCH)


def format_interval(length: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{millis(length)} milliseconds"


def to_whole_units(duration_ms: Column, unit: timedelta) -> Column:
    """Convert a duration in milliseconds to whole units, truncating toward zero."""
    return F.call_function("div", duration_ms, F.lit(millis(unit)))


def floor_ms(time_ms: Column, length: timedelta) -> Column:
    """Round epoch milliseconds down to the start of the epoch-aligned window."""
    if length < MILLISECOND:
        raise ValueError(f"a window must last at least a millisecond, not {length}")
    return time_ms - F.pmod(time_ms, F.lit(millis(length)))


def ceil_ms(time_ms: Column, length: timedelta) -> Column:
    """Return the first window boundary at or after ``time_ms``."""
    return -floor_ms(-time_ms, length)


def window_end_ms(time: Column | str, length: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned window containing a timestamp."""
    return floor_ms(F.unix_millis(time), length) + millis(length)


def utc_date(time_ms: Column) -> Column:
    return F.date_from_unix_date(
        to_whole_units(floor_ms(time_ms, DAY), DAY).cast("int")
    )


def date_of(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return utc_date(F.unix_millis(time))


def hour_of(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return _extract_time_field(time, HOUR, DAY).cast("int")


def iso_hour(time: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 UTC hour, e.g. ``2025-05-07T08``."""
    return F.concat(
        date_of(time).cast("string"), F.lit("T"), _zero_pad(hour_of(time), 2)
    )


def iso_instant(time: Column | str) -> Column:
    """A timestamp like ``2025-05-07T08:07:07Z``, with milliseconds only when there are some."""
    fraction = _extract_time_field(time, MILLISECOND, SECOND)
    return F.concat(
        iso_hour(time),
        F.lit(":"),
        _zero_pad(_extract_time_field(time, MINUTE, HOUR), 2),
        F.lit(":"),
        _zero_pad(_extract_time_field(time, SECOND, MINUTE), 2),
        F.when(fraction == 0, "").otherwise(
            F.concat(F.lit("."), _zero_pad(fraction, 3))
        ),
        F.lit("Z"),
    )


def _extract_time_field(
    time: Column | str, unit: timedelta, period: timedelta
) -> Column:
    return to_whole_units(F.pmod(F.unix_millis(time), F.lit(millis(period))), unit)


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
