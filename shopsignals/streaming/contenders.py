"""Top-N candidate selection for streaming sliding windows over millions of keys.

Spark's windowed aggregation would keep one state row per window and key. Instead, keys are hashed into shards,
which store each event once, as a span (see ``operators.windows``). A shard has the complete count for each of its
keys, so when windows close it emits only the steps (window ranges with a constant count) that can reach the top N.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming.state import GroupState

from shopsignals.operators.windows import SlidingWindow
from shopsignals.streaming.clock import WATERMARK_OFFSET
from shopsignals.streaming.output import StateShards
from shopsignals.streaming.state import (
    combine,
    epoch_time,
    load,
    apply_with_sharded_state,
    save_compressed_state,
    set_event_time_timeout,
    get_watermark,
)

_SPAN_COLUMNS = ["name", "first", "last", "cnt"]
# Spark rejects timeout timestamps earlier than the first millisecond of watermark time.
_MIN_TIMEOUT_TIME = 1_000 - WATERMARK_OFFSET


def compute_top_n_candidate_steps(
    events_df: DataFrame,
    counted_df: DataFrame,
    key: str,
    window: SlidingWindow,
    n: int,
    shards: StateShards,
) -> DataFrame:
    """Count ``counted_df`` by a bigint ``key`` and emit candidate steps for the windows that each batch closes.

    The candidates include the ``n`` highest counts of each such window, with ties going to the lower key.
    ``events_df`` must come from ``apply_watermark``, and ``counted_df`` is the subset to count, with non-null keys.
    An event counts only in windows that no earlier batch has closed. If an event is late for a window, an extra
    step with a zero count identifies the first window that was still open.
    """
    window_bounds = window.first("event_ts").alias("first"), window.last(
        "event_ts"
    ).alias("last")
    spans_df = combine(
        counted_df.select(
            col(key).alias("name"), *window_bounds, lit(1).cast("bigint").alias("cnt")
        ),
        cnt="sum",
    )
    # Initialize every shard with empty spans, so it knows which windows closed before its first event.
    heartbeats_df = combine(
        events_df.select(lit(0).alias("log"), epoch_time()), time="max"
    )
    empty_spans_df = heartbeats_df.select(
        *(lit(0).cast("bigint").alias(name) for name in _SPAN_COLUMNS),
        explode(shards.all()).alias("to"),
    )
    sharded_df = spans_df.withColumn("to", shards("name")).unionByName(empty_spans_df)
    update_state = partial(_update_candidate_state, window=window, n=n)
    return apply_with_sharded_state(
        sharded_df, col("to"), update_state, spans_df.schema.toDDL(), timers=True
    ).withColumnRenamed("name", key)


def _update_candidate_state(
    _: tuple,
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
    window: SlidingWindow,
    n: int,
) -> Iterator[pd.DataFrame]:
    stored_spans, previous_watermark = (
        load(state) if state.exists else (None, -WATERMARK_OFFSET)
    )
    watermark = get_watermark(state)
    first_closed, first_open = (
        (time - window.size) // window.slide + 1
        for time in (previous_watermark, watermark)
    )
    new_spans = (
        []
        if state.hasTimedOut
        else [pdf.loc[pdf["cnt"] > 0, _SPAN_COLUMNS] for pdf in arrivals]
    )
    spans = pd.concat([stored_spans, *new_spans], ignore_index=True)

    open_spans = (
        _within(spans, first_open, None)
        .groupby(["first", "last", "name"], as_index=False)["cnt"]
        .sum()
    )
    save_compressed_state(state, open_spans[_SPAN_COLUMNS], watermark)
    set_event_time_timeout(
        state, max(first_open * window.slide + window.size - 1, _MIN_TIMEOUT_TIME)
    )

    closed_spans = _within(spans, first_closed, first_open - 1)
    if len(closed_spans):
        sorted_steps = _spans_to_steps(closed_spans).sort_values(
            "cnt", ascending=False, kind="stable"
        )
        yield sorted_steps.groupby(["first", "last"], sort=False).head(n)
    if (spans["first"] < first_closed).any():
        yield pd.DataFrame(
            {"name": [0], "first": first_closed, "last": first_closed, "cnt": 0}
        )


def _within(spans: pd.DataFrame, first: int, last: int | None) -> pd.DataFrame:
    spans = spans.assign(
        first=spans["first"].clip(lower=first), last=spans["last"].clip(upper=last)
    )
    return spans[spans["first"] <= spans["last"]]


def _spans_to_steps(spans: pd.DataFrame) -> pd.DataFrame:
    """Aggregate spans into steps, sorted by key. Each key's deltas sum to zero, so one cumulative sum covers all keys."""
    key, first, last, cnt = (spans[column].to_numpy() for column in _SPAN_COLUMNS)
    keys = np.tile(key, 2)
    boundaries = np.concatenate([first, last + 1])
    deltas = np.concatenate([cnt, -cnt])
    order = np.lexsort((boundaries, keys))
    keys = keys[order]
    boundaries = boundaries[order]
    running_counts = np.cumsum(deltas[order])
    starts = np.flatnonzero(
        (running_counts[:-1] > 0) & (boundaries[:-1] < boundaries[1:])
    )
    return pd.DataFrame(
        dict(
            zip(
                _SPAN_COLUMNS,
                (
                    keys[starts],
                    boundaries[starts],
                    boundaries[starts + 1] - 1,
                    running_counts[starts],
                ),
            )
        )
    )
