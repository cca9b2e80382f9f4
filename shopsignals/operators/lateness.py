"""Late-event handling with per-row watermarks.

An event's *watermark* is the maximum event time among earlier arrivals, minus a delay. A window is
published once the watermark reaches its end, and then accepts revisions for the allowed *lateness*.
Because arrival order is defined by ``seq`` alone, results do not depend on processing time or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, timestamp_literal, subtract_duration
from shopsignals.operators.joins import prepare_for_skew_join
from shopsignals.operators.timeline import (
    ARRIVAL_ORDER,
    Timeline,
    max_before,
    running_count,
    scan,
)
from shopsignals.operators.windows import SlidingWindow, aggregate_spans_to_steps

NO_LATENESS = "0 seconds"


def arrival_timeline(log: DataFrame) -> Timeline:
    """Build the ``Timeline`` for ``add_watermarks``. Only ``seq`` is read, so the log need not be parsed yet."""
    return Timeline.measure(log, [], ARRIVAL_ORDER)


def add_watermarks(
    events: DataFrame,
    delay: Duration,
    previous_max_time: int | None = None,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Add a ``watermark`` column, null for the first arrival. Events without a timestamp are dropped.

    ``previous_max_time`` is the maximum event time, in epoch microseconds, of arrivals that precede ``events``.
    """
    timeline = timeline or arrival_timeline(events)
    watermarked = timeline.scan(
        events.filter(all_not_null("event_ts")),
        {"watermark": max_before(col("event_ts"))},
    )
    return watermarked.withColumn(
        "watermark",
        subtract_duration(
            greatest("watermark", timestamp_literal(previous_max_time)), delay
        ),
    )


def first_open_window(window: SlidingWindow, lateness: Duration) -> Column:
    """Return the first window that still accepts a watermarked event, or an index past its last window if none does."""
    return window.first(greatest("event_ts", subtract_duration("watermark", lateness)))


def is_too_late(window: SlidingWindow, lateness: Duration) -> Column:
    return first_open_window(window, lateness) > window.last("event_ts")


def accepted_event_spans(
    watermarked: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    lateness: Duration,
) -> DataFrame:
    """Aggregate watermarked events into spans, counting each event only in the windows still open when it arrived."""
    bounds = first_open_window(window, lateness).alias("first"), window.last(
        "event_ts"
    ).alias("last")
    return (
        watermarked.filter(~is_too_late(window, lateness))
        .groupBy(*keys, *bounds)
        .agg(count("*").alias("cnt"))
    )


def find_revising_events(
    watermarked: DataFrame, window: SlidingWindow, lateness: Duration
) -> DataFrame:
    """Return the late events that revise published windows, with the ``first`` and ``last`` window affected."""
    last_published = least(window.last("event_ts"), window.first("watermark") - 1)
    with_bounds = watermarked.withColumns(
        {"first": first_open_window(window, lateness), "last": last_published}
    )
    return with_bounds.filter(
        (col("watermark") > col("event_ts")) & (col("first") <= col("last"))
    )


def count_revisions(
    watermarked: DataFrame, key: str, window: SlidingWindow, lateness: Duration
) -> DataFrame:
    """Return one row per late event and published window it revises.

    The columns are ``seq``, ``window_end``, ``key`` and the updated ``cnt``. ``watermarked`` is scanned several times.
    """
    on_time_spans = accepted_event_spans(watermarked, [key], window, NO_LATENESS)
    return compute_revised_counts(
        on_time_spans, find_revising_events(watermarked, window, lateness), key, window
    )


def compute_revised_counts(
    spans: DataFrame, revising_events: DataFrame, key: str, window: SlidingWindow
) -> DataFrame:
    """Compute the output of ``count_revisions`` from the published ``spans`` and the ``revising_events``.

    Watermarks never decrease, so all of a window's on-time events precede its revisions. The updated
    count is therefore the published count plus the revision number.
    """
    revisions = revising_events.select(
        "seq", key, explode(sequence("first", "last")).alias("number")
    )
    numbered = scan(
        revisions, [key, "number"], ARRIVAL_ORDER, {"revision": running_count()}
    )
    steps = aggregate_spans_to_steps(spans, [key], window)
    published = prepare_for_skew_join(steps, key).withColumnRenamed(
        key, "published_key"
    )
    # Within a block, a key has at most one step per window, which bounds the comparisons per revision.
    join_condition = (
        (col(key) == col("published_key"))
        & (window.block(col("number")) == col("block"))
        & col("number").between(col("first"), col("last"))
    )
    return numbered.join(published, join_condition, "left").select(
        "seq",
        window.end(col("number")),
        key,
        (coalesce("cnt", lit(0)) + col("revision")).alias("cnt"),
    )
