"""Event-time and watermark helpers for streams.

Spark's watermark starts at the Unix epoch and drops older rows, so it is defined on an internal column of
timestamps shifted far forward. ``to_watermark_time`` applies the same offset to any other timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from shopsignals.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    Duration,
    timestamp_literal,
    to_interval_string,
    to_micros,
)
from shopsignals.operators.windows import SlidingWindow

# Watermark delay for in-order feeds: just enough that an event tied with the latest event time is not late.
IN_ORDER_DELAY = "1 millisecond"

# A bounded stream ends with a marker at this time (epoch microseconds). It is far beyond any calendar
# time, so it closes every window and fires every pending timeout.
END_OF_INPUT_TIME = 10**12 * MICROS_PER_SECOND
# Offset from event time to watermark time. It exceeds the interval from the year 1 to 1970.
WATERMARK_OFFSET = 10**11 * MICROS_PER_SECOND
# An event more than this far ahead of processing time is kept, but does not advance the watermark.
MAX_LEAD = MICROS_PER_DAY

# Column metadata that Spark's stateful operators use to identify the event-time column.
_EVENT_TIME_METADATA = {"spark.watermarkDelayMs": 0}


class UnnumberedStreamError(ValueError):
    """Raised when a job that depends on arrival order is given events without ``seq``."""


def is_end_marker(time_col: Column | str = "event_ts") -> Column:
    """Return a non-null predicate that matches the end-of-input marker in any time zone."""
    return (unix_micros(time_col) >= END_OF_INPUT_TIME - MICROS_PER_DAY).eqNullSafe(
        True
    )


def apply_watermark(
    events_df: DataFrame, delay: Duration, time_col: str = "event_ts"
) -> DataFrame:
    """Apply a watermark of ``delay`` over all events, and drop the end marker and rows with a null timestamp.

    Spark pushes downstream filters below a watermark unless they reference its column. The watermark would
    then stall whenever only filtered-out events arrive, so every column is made to depend on that column.
    """
    if to_micros(delay) < 0:
        raise ValueError(f"the allowed delay cannot be negative, got {delay!r}")
    event_micros = unix_micros(time_col)
    is_far_future = (
        event_micros > unix_micros(current_timestamp()) + MAX_LEAD
    ) & ~is_end_marker(time_col)
    watermark_time = timestamp_micros(
        when(is_far_future, 0).otherwise(event_micros + WATERMARK_OFFSET)
    )
    is_event = col("_clock") < timestamp_literal(
        END_OF_INPUT_TIME - MICROS_PER_DAY + WATERMARK_OFFSET
    )
    guarded_columns = (
        when(is_event, col(name)).alias(name) for name in events_df.columns
    )
    watermarked_df = events_df.withColumn("_clock", watermark_time).withWatermark(
        "_clock", to_interval_string(delay)
    )
    return watermarked_df.filter(is_event).select(*guarded_columns)


def to_watermark_time(time_col: Column | str, name: str = "due") -> Column:
    """Convert event time to watermark time. State grouped by the result is evicted when the watermark reaches it."""
    return timestamp_micros(unix_micros(time_col) + WATERMARK_OFFSET).alias(
        name, metadata=_EVENT_TIME_METADATA
    )


def from_watermark_time(name: str = "due") -> Column:
    """Convert a column created by ``to_watermark_time`` back to event time."""
    return timestamp_micros(unix_micros(name) - WATERMARK_OFFSET)


def never_late_time() -> Column:
    """Return an event time that Spark never drops as late, for stateful functions that handle lateness themselves."""
    return to_watermark_time(timestamp_literal(None))


def explode_windows(events_df: DataFrame, window: SlidingWindow) -> DataFrame:
    """Return one row per event and window containing it, with ``due`` set to the window end in watermark time."""
    exploded_df = events_df.withColumn(
        "_window", explode(sequence(window.first("event_ts"), window.last("event_ts")))
    )
    return exploded_df.select(
        *events_df.columns, to_watermark_time(window.end(col("_window")))
    )


def require_arrival_order(*streams: DataFrame) -> None:
    if any("seq" not in df.columns for df in streams):
        raise UnnumberedStreamError(
            "this job needs arrival positions; pass live text through number_live_text first"
        )
