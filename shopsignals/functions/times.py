"""Durations and event-time arithmetic.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

Duration = str | timedelta

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_MICROS_PER_UNIT = {
    "millisecond": 1_000,
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "day": MICROS_PER_DAY,
}
_DURATION_PATTERN = re.compile(
    rf"\s*([+-]?[0-9]+)\s*({'|'.join(_MICROS_PER_UNIT)})s?\s*"
)


def to_micros(duration: Duration) -> int:
    """Convert a ``timedelta`` or a string such as ``"15 minutes"`` to microseconds."""
    if isinstance(duration, timedelta):
        return duration // timedelta(microseconds=1)
    match = _DURATION_PATTERN.fullmatch(duration)
    if match is None:
        raise ValueError(
            f"expected a duration such as '5 seconds' or '1 hour', got {duration!r}"
        )
    return int(match[1]) * _MICROS_PER_UNIT[match[2]]


def to_interval_string(duration: Duration) -> str:
    """Format a duration as an interval string accepted by ``window`` and ``withWatermark``."""
    seconds, micros = divmod(to_micros(duration), MICROS_PER_SECOND)
    return f"{seconds} seconds {micros} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Return a timestamp literal, or null for ``None``."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def add_duration(timestamp: Column | str, duration: Duration) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def subtract_duration(timestamp: Column | str, duration: Duration) -> Column:
    return timestamp_micros(unix_micros(timestamp) - to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def window_start(timestamp: Column | str, size: Duration) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``."""
    if to_micros(size) <= 0:
        raise ValueError(f"a window must have a positive size, got {size!r}")
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(size))))


def window_end(timestamp: Column | str, size: Duration) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing ``timestamp``."""
    return add_duration(window_start(timestamp, size), size).alias("window_end")


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def to_local_date(timestamp: Column | str, time_zone: str) -> Column:
    """Return the calendar date of ``timestamp`` in ``time_zone``, given as a UTC offset or a region name."""
    return to_utc_date(from_utc_timestamp(timestamp, time_zone))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    return pmod(floor_div(unix_seconds(timestamp), 3_600), lit(24)).cast("int")


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC with second precision, e.g. ``2024-03-01 09:05:00``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + unix_seconds(timestamp) * lit(timedelta(seconds=1))).cast("string")
