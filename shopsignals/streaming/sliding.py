"""Streaming sliding-window counts for cases where hundreds or thousands of windows overlap.

Spark's windowed aggregation would keep one state row per window and update each for every event. Here
a key's state holds only the change points at which its count increases or decreases: at most two per slide
of the open windows, regardless of the number of events.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopsignals.functions.times import Duration
from shopsignals.operators.windows import SlidingWindow, explode_steps
from shopsignals.streaming.clock import never_late_time, apply_watermark
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.state import combine, set_event_time_timeout, get_watermark


def start_sliding_counts(
    events: DataFrame,
    output: StreamOutput,
    table: str,
    keys: Sequence[str],
    window: SlidingWindow,
    delay: Duration,
    key_filter: Column | None = None,
    postprocess: Callable[[DataFrame], DataFrame] = lambda counts: counts,
) -> list[StreamingQuery]:
    """Append ``window_end``, the keys and ``cnt`` for each non-empty window once it closes, applying ``postprocess`` first.

    ``key_filter`` is a condition on the keys; events that fail it only advance the watermark. A late event is excluded
    from closed windows but still counts in open ones. With ``output.keep_late``, it is also written to ``{table}_late``.
    """
    window_bounds = window.first("event_ts").alias("first"), window.last(
        "event_ts"
    ).alias("last")
    filtered_events = apply_watermark(events, delay).where(
        lit(True) if key_filter is None else key_filter
    )
    spans = combine(
        filtered_events.select(
            *keys, *window_bounds, lit(1).cast("bigint").alias("cnt")
        ),
        cnt="sum",
    )
    steps = (
        spans.select("*", never_late_time())
        .groupBy(*keys)
        .applyInPandasWithState(
            partial(
                _update_window_state,
                keys=tuple(keys),
                size=window.size,
                slide=window.slide,
            ),
            outputStructType=spans.schema,
            stateStructType="points binary, changes binary",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )

    def to_window_counts(closed_steps: DataFrame) -> DataFrame:
        return postprocess(
            explode_steps(closed_steps.where(col("cnt") > 0), [*keys, "cnt"], window)
        )

    def write_batch_with_late_events(
        batch_id: int, closed_steps: DataFrame, batch_events: DataFrame
    ) -> None:
        if late_marker := closed_steps.where(col("cnt") == 0).first():
            output.append(
                batch_events.where(window.first("event_ts") < late_marker["first"]),
                f"{table}_late",
                batch_id,
            )
        output.append(to_window_counts(closed_steps), table, batch_id)

    if output.keep_late:
        return output.for_each_batch_of(
            [steps, filtered_events], table, write_batch_with_late_events
        )
    return output.publish(to_window_counts(steps), table)


def _update_window_state(
    key: tuple,
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
    keys: tuple[str, ...],
    size: int,
    slide: int,
) -> Iterator[pd.DataFrame]:
    """Merge a key's new spans into its change points and emit the steps (constant-count ranges) of closed windows.

    If a span arrived too late for one of its windows, also emit a zero-count marker row with the first open window.
    """
    first_open = (get_watermark(state) - size) // slide + 1
    any_late = False
    points, deltas = (
        np.frombuffer(buffer, "<i8") for buffer in state.getOption or (b"", b"")
    )
    points, deltas = _merge_changes([points, [first_open]], [deltas, [0]])
    for spans in () if state.hasTimedOut else arrivals:
        first, last, cnt = spans[["first", "last", "cnt"]].to_numpy(np.int64).T
        any_late |= (first < first_open).any()
        starts = np.maximum(first, first_open)
        ends = np.maximum(last + 1, first_open)
        points, deltas = _merge_changes([points, starts, ends], [deltas, cnt, -cnt])

    running_counts = np.cumsum(deltas)
    num_closed = int(np.searchsorted(points, first_open))
    steps = pd.DataFrame(
        {
            "first": points[:num_closed],
            "last": points[1 : num_closed + 1] - 1,
            "cnt": running_counts[:num_closed],
        }
    )

    deltas[num_closed] = running_counts[num_closed]
    pending_idx = num_closed + np.flatnonzero(deltas[num_closed:])
    if len(pending_idx):
        state.update((points[pending_idx].tobytes(), deltas[pending_idx].tobytes()))
        set_event_time_timeout(state, points[pending_idx[0]] * slide + size - 1)
    else:
        state.remove()
    key_values = dict(zip(keys, key))
    yield steps[steps["cnt"] > 0].assign(**key_values)
    if any_late:
        yield pd.DataFrame(
            {"first": [first_open], "last": first_open, "cnt": 0, **key_values}
        )


def _merge_changes(points: list, deltas: list) -> tuple[np.ndarray, np.ndarray]:
    unique_points, inverse_idx = np.unique(
        np.concatenate(points).astype("<i8"), return_inverse=True
    )
    totals = np.zeros_like(unique_points)
    np.add.at(totals, inverse_idx, np.concatenate(deltas))
    return unique_points, totals
