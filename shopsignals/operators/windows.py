"""Sliding-window counts whose cost does not grow with the number of windows an event falls in.

Spark's ``window`` duplicates a row into each of its windows: 17,280 copies for a one-day window with
a five-second slide. This module indexes the windows instead and uses two compact representations,
both rows of a ``first`` and ``last`` window index and a count:

*spans*
    Pre-aggregated events, each counted in a range of windows. A key's spans may overlap.
*steps*
    Ranges of windows over which a key's total is constant. They come from a running sum of the deltas
    at span boundaries, and only steps are exploded to one row per window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, floor_div, to_micros


@dataclass(frozen=True)
class SlidingWindow:
    """A sliding window where index ``k`` covers ``[k * slide, k * slide + size)``, in epoch microseconds."""

    size: int
    slide: int

    @classmethod
    def of(cls, size: Duration, slide: Duration) -> SlidingWindow:
        if not 0 < to_micros(slide) <= to_micros(size):
            raise ValueError(
                f"the slide must be positive and at most the size, got {slide!r} and {size!r}"
            )
        return cls(to_micros(size), to_micros(slide))

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain any one timestamp."""
        return math.ceil(self.size / self.slide)

    def first(self, timestamp: Column | str) -> Column:
        """Return the index of the first window that ends after ``timestamp``."""
        return floor_div(unix_micros(timestamp) - self.size, self.slide) + 1

    def last(self, timestamp: Column | str) -> Column:
        """Return the index of the last window that starts at or before ``timestamp``."""
        return floor_div(unix_micros(timestamp), self.slide)

    def end(self, window_index: Column) -> Column:
        return timestamp_micros(window_index * self.slide + self.size).alias(
            "window_end"
        )

    def block(self, window_index: Column) -> Column:
        """Return a window's block index. Each block holds ``overlap`` windows and is computed independently."""
        return floor_div(window_index, self.overlap)


def build_event_spans(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Build spans that count each event with a non-null timestamp once."""
    bounds = window.first("event_ts").alias("first"), window.last("event_ts").alias(
        "last"
    )
    return (
        events.filter(all_not_null("event_ts"))
        .groupBy(*keys, *bounds)
        .agg(count("*").alias("cnt"))
    )


def build_distinct_spans(
    events: DataFrame, keys: Sequence[str], distinct_col: str, window: SlidingWindow
) -> DataFrame:
    """Build spans that count each distinct ``distinct_col`` value once per window.

    Every span is at least one block long, give or take one window, so a value covers a prefix of a block,
    a suffix, or both. Both are found by aggregation, and the suffix is trimmed where they overlap.
    """
    block_start, block_stop = _block_bounds(window)
    first, last = col("first"), col("last")
    coverage = (
        events.filter(all_not_null(distinct_col, "event_ts"))
        .select(
            *keys,
            distinct_col,
            window.first("event_ts").alias("first"),
            window.last("event_ts").alias("last"),
        )
        .withColumn("block", _explode_blocks(window))
        .groupBy(*keys, distinct_col, "block")
        .agg(
            F.max(when(first <= block_start, last)).alias("head_last"),
            F.min(when(first > block_start, first)).alias("tail_first"),
        )
    )
    prefix = struct(block_start.alias("first"), col("head_last").alias("last"))
    suffix_start = when(
        col("tail_first").isNotNull(), greatest("tail_first", col("head_last") + 1)
    )
    suffix = struct(suffix_start.alias("first"), (block_stop - 1).alias("last"))
    ranges = coverage.select(*keys, inline(array(prefix, suffix))).filter(first <= last)
    return ranges.groupBy(*keys, "first", "last").agg(count("*").alias("cnt"))


def aggregate_spans_to_steps(
    spans: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    measures: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum overlapping spans into steps, keeping those whose first measure is positive.

    A span is replicated to every block it overlaps, so the running sum restarts in each block: a
    hot key is spread over as many tasks as it has blocks, and steps never cross a block boundary.
    """
    block_start, block_stop = _block_bounds(window)
    start_delta = struct(greatest("first", block_start).alias("first"), *measures)
    end_delta = struct(
        (col("last") + 1).alias("first"),
        *((-col(name)).alias(name) for name in measures),
    )
    deltas = (
        spans.withColumn("block", _explode_blocks(window))
        .select(*keys, "block", inline(array(start_delta, end_delta)))
        .filter(col("first") < block_stop)
    )
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode.
    deltas = deltas.repartition(
        int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys, "block"
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("first")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    steps = deltas.select(
        *keys,
        "block",
        "first",
        (coalesce(lead("first").over(block_window), block_stop) - 1).alias("last"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in measures),
    )
    return steps.filter((col("first") <= col("last")) & (col(measures[0]) > 0))


def explode_steps(
    steps: DataFrame, columns: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Explode each step to one row per window, with ``window_end`` and the given columns."""
    exploded = steps.select(
        explode(sequence("first", "last")).alias("_window"), *columns
    )
    return exploded.select(window.end(col("_window")), *columns)


def sum_spans_by_window(
    spans: DataFrame,
    keys: Sequence[str],
    window: SlidingWindow,
    measures: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Return ``window_end``, the keys and the summed measures for every window covered by a span."""
    return explode_steps(
        aggregate_spans_to_steps(spans, keys, window, measures),
        [*keys, *measures],
        window,
    )


def sliding_counts(
    events: DataFrame, keys: Sequence[str], window: SlidingWindow
) -> DataFrame:
    """Return ``window_end``, the keys and ``cnt`` for every non-empty window. Null keys form their own group."""
    return sum_spans_by_window(build_event_spans(events, keys, window), keys, window)


def sliding_distinct_counts(
    events: DataFrame, keys: Sequence[str], distinct_col: str, window: SlidingWindow
) -> DataFrame:
    """Like ``sliding_counts``, but ``cnt`` is the exact number of distinct non-null ``distinct_col`` values."""
    return sum_spans_by_window(
        build_distinct_spans(events, keys, distinct_col, window), keys, window
    )


def _explode_blocks(window: SlidingWindow) -> Column:
    return explode(sequence(window.block(col("first")), window.block(col("last"))))


def _block_bounds(window: SlidingWindow) -> tuple[Column, Column]:
    block_start = col("block") * window.overlap
    return block_start, block_start + window.overlap
