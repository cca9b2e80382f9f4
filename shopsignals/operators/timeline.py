"""Skew-resistant running aggregates over each key's ordered rows.

``Window.partitionBy(key).orderBy(...)`` sorts all rows of a key in one task, which stalls on hot keys
such as a crawler or an account under attack. A ``Timeline`` first profiles the input. If there are no
hot keys, the scan uses that plain window. Otherwise each hot key is range-partitioned into slices; the
window runs per slice, and each result is combined with a summary of the preceding slices. Split points
(``cuts``) include ``seq``, so even a large run of identical events is split. They only affect how work
is distributed: results are exact and do not depend on them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from shopsignals.workspace import materialize

EVENT_ORDER = ("event_ts", "seq")
ARRIVAL_ORDER = ("seq",)

# Session config for the target rows per slice, which is also the minimum size at which a key may be split.
SLICE_ROWS_CONF_KEY = "spark.shopsignals.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
# The slice size grows to stay within this count, which bounds the sample and the broadcast table below.
MAX_SLICES = 8_192
SAMPLES_PER_SLICE = 16

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over a key's ordered rows, created by the factory functions below.

    ``accumulate`` is the window function, ``summarise`` aggregates a slice given each row's position,
    and ``combine`` merges the result within a slice with the value carried over from other slices.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool
    backward: bool = False

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        direction = desc if self.backward else asc
        window_spec = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame_end = Window.currentRow if self.inclusive else -1
        return self.accumulate(self.value).over(
            window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Count rows matching ``condition`` up to and including the current row; without one, return the row number."""
    return RunningAggregate(
        lit(1) if condition is None else when(condition, 1).otherwise(0),
        accumulate=F.sum,
        summarise=lambda value, _: F.sum(value),
        combine=lambda slice_count, offset: slice_count + coalesce(offset, lit(0)),
        inclusive=True,
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` up to and including the current row."""
    return RunningAggregate(
        value,
        accumulate=F.max,
        summarise=lambda value, _: F.max(value),
        combine=greatest,
        inclusive=True,
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` among preceding rows."""
    return replace(running_max(value), inclusive=False)


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` among preceding rows."""
    return _nearest_non_null(value, max_by, backward=False)


def first_after(value: Column) -> RunningAggregate:
    """Return the first non-null ``value`` among following rows."""
    return _nearest_non_null(value, min_by, backward=True)


def _nearest_non_null(
    value: Column, agg_fn: Callable[[Column, Column], Column], backward: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        accumulate=lambda value: last(value, ignorenulls=True),
        summarise=lambda value, position: agg_fn(
            value, when(value.isNotNull(), position)
        ),
        combine=coalesce,
        inclusive=False,
        backward=backward,
    )


@dataclass(frozen=True)
class Timeline:
    """A per-key row ordering, with the split points (``cuts``) for its hot keys.

    The ``order`` columns must be non-null integers, booleans or timestamps that together are unique
    within a key. With no ``keys``, the whole input is treated as one sequence.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...] = ()

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = EVENT_ORDER
    ) -> Timeline:
        """Count ``df`` and, if it is large, find hot keys and their split points from a bounded sample.

        This runs eagerly and reads only the key and order columns. The result can be reused for DataFrames
        derived from ``df``, so measure a cheap upstream DataFrame rather than the output of a shuffle.
        """
        unsplit_timeline = cls(tuple(keys), tuple(order))
        conf, row_count = df.sparkSession.conf, df.count()
        configured_slice_rows = int(
            conf.get(SLICE_ROWS_CONF_KEY, str(DEFAULT_SLICE_ROWS))
        )
        slice_rows = max(configured_slice_rows, math.ceil(row_count / MAX_SLICES), 1)
        if row_count <= slice_rows:
            return unsplit_timeline
        stride = min(SAMPLES_PER_SLICE, slice_rows)
        sample = (
            df.select(*keys, *order)
            .sample(stride / slice_rows, seed=0)
            .select(unsplit_timeline._position(df))
        )
        positions = sorted(tuple(position) for (position,) in sample.collect())
        # A key smaller than half an average shuffle partition cannot cause a straggler, whatever its row count.
        skew_threshold = (
            len(positions) / int(conf.get("spark.sql.shuffle.partitions")) / 2
        )
        samples_by_key = (list(group) for _, group in groupby(positions, itemgetter(0)))
        return replace(
            unsplit_timeline,
            cuts=tuple(
                split_point
                for key_samples in samples_by_key
                if len(key_samples) > skew_threshold
                for split_point in key_samples[stride::stride]
            ),
        )

    def scan(self, df: DataFrame, *passes: Mapping[str, RunningAggregate]) -> DataFrame:
        """Add one column per running aggregate. A pass may use columns from earlier passes; all share one shuffle.

        If any keys are split, each pass eagerly materializes a small table of slice summaries. The result
        then reads ``df`` once, regardless of how many passes or further scans build on it.
        """
        if not self.cuts:
            for aggregates in passes:
                df = df.withColumns(
                    {
                        name: agg.over(self.keys, self.order)
                        for name, agg in aggregates.items()
                    }
                )
            return df
        df = df.withColumn(
            _SLICE_COLUMN, when(self._is_cut(), self._slice_number(df)).otherwise(-1)
        )
        for aggregates in passes:
            df = self._scan_slices(df, aggregates)
        return df.drop(_SLICE_COLUMN)

    def _scan_slices(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        slice_keys = [*self.keys, _SLICE_COLUMN]
        position = struct(*self.order)
        summaries = (
            df.filter(self._is_cut())
            .groupBy(*slice_keys)
            .agg(
                *(
                    agg.summarise(agg.value, position).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        carry_over = summaries.select(
            *(col(name).alias(f"_of{name}") for name in slice_keys),
            *(
                replace(agg, value=col(name), inclusive=False)
                .over(self.keys, [_SLICE_COLUMN])
                .alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
        partial_results = df.withColumns(
            {name: agg.over(slice_keys, self.order) for name, agg in aggregates.items()}
        )
        # Safe to broadcast: one row per slice of a hot key, so at most about 2 * MAX_SLICES for any input size.
        join_condition = [
            col(name).eqNullSafe(col(f"_of{name}")) for name in slice_keys
        ]
        joined = partial_results.join(
            broadcast(materialize(carry_over, "slice-summaries")),
            join_condition,
            "left",
        )
        combined_cols = {
            name: agg.combine(col(name), col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        return joined.withColumns(combined_cols).drop(*carry_over.columns)

    def _key_hash(self) -> Column:
        return xxhash64(*self.keys) if self.keys else lit(0).cast("bigint")

    def _is_cut(self) -> Column:
        return self._key_hash().isin(
            sorted({split_point[0] for split_point in self.cuts})
        )

    def _position(self, df: DataFrame) -> Column:
        """Encode a row's key hash and order columns as an integer array that preserves the sort order."""
        order_values = (
            (
                unix_micros(name)
                if df.schema[name].dataType == TimestampType()
                else col(name).cast("bigint")
            )
            for name in self.order
        )
        return array(self._key_hash(), *order_values)

    def _slice_number(self, df: DataFrame) -> Column:
        """Count the split points at or before each row, using binary search."""
        split_points = from_json(lit(json.dumps(self.cuts)), "array<array<bigint>>")
        position = self._position(df)
        step_sizes = lit(
            [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        )
        return aggregate(
            step_sizes,
            lit(0),
            lambda acc, step: when(
                get(split_points, acc + step - 1) <= position, acc + step
            ).otherwise(acc),
        )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Profile ``df`` for hot keys and add the running aggregate columns."""
    return Timeline.measure(df, keys, order).scan(df, *passes)
