"""Sliding-window counts that late events may revise, with lateness defined as in ``operators.lateness``.

Span counts are additive, so state is sharded by ``seq`` regardless of key. The few events that advance the
maximum event time are replicated to every shard, so each shard can compute the watermark at the arrival of
each of its own events. Spans stay in state until their windows no longer accept revisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming.state import GroupState

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, to_micros
from shopsignals.operators.windows import SlidingWindow
from shopsignals.streaming.clock import WATERMARK_OFFSET
from shopsignals.streaming.output import StateShards
from shopsignals.streaming.state import (
    combine,
    epoch_time,
    load,
    apply_with_sharded_state,
    save_state,
)

_RESULT_SCHEMA = "kind string, name string, first bigint, last bigint, cnt bigint, seq bigint, first_closed bigint"


def compute_revisable_spans(
    events: DataFrame,
    counted_events: DataFrame,
    key: str,
    window: SlidingWindow,
    delay: Duration,
    lateness: Duration,
    shards: StateShards,
) -> DataFrame:
    """Emit the spans of ``counted_events``, by a string ``key``, in the closed windows that each batch could change.

    ``kind`` is ``count`` for a window's count before the batch's revisions, ``revision`` for one late event (identified
    by ``seq``), and ``late`` for an event too late for all its windows. ``first_closed`` is the first window the batch closes.
    """
    event_times = combine(
        events.where(all_not_null("event_ts")).select(epoch_time(), "seq"), seq="min"
    )
    max_time_updates = event_times.mapInArrow(
        _filter_running_max_times, event_times.schema
    ).withColumn("to", explode(shards.all()))
    sharded_events = counted_events.select(
        epoch_time(), "seq", shards("seq").alias("to"), col(key).alias("name")
    )
    update_state = partial(
        _update_revision_state,
        window=window,
        delay=to_micros(delay),
        lateness=to_micros(lateness),
    )
    rows = sharded_events.unionByName(max_time_updates, allowMissingColumns=True)
    return apply_with_sharded_state(
        rows, col("to"), update_state, _RESULT_SCHEMA
    ).withColumnRenamed("name", key)


def _filter_running_max_times(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by("seq")
        times = sorted_batch["time"].to_numpy()
        yield sorted_batch.filter(times == np.maximum.accumulate(times))


def _update_revision_state(
    _: tuple,
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
    window: SlidingWindow,
    delay: int,
    lateness: int,
) -> Iterator[pd.DataFrame]:
    def first_window(time):
        return (time - window.size) // window.slide + 1

    stored_spans, prev_max_time = (
        load(state) if state.exists else (None, -WATERMARK_OFFSET)
    )
    rows = pd.concat(arrivals).sort_values("seq", ignore_index=True)
    rows["watermark"] = np.maximum(rows["time"].cummax(), prev_max_time) - delay
    watermark = rows["watermark"].iloc[-1]
    rows = rows[rows["name"].notna()]

    new_spans = rows[["name", "seq"]].assign(last=rows["time"] // window.slide, cnt=1)
    on_time = new_spans.assign(
        first=first_window(np.maximum(rows["time"], rows["watermark"]))
    )
    accepted = new_spans.assign(
        first=first_window(np.maximum(rows["time"], rows["watermark"] - lateness))
    )
    save_state(
        state,
        _clip_and_sum_spans(
            [stored_spans, accepted], first_window(watermark - lateness), None
        ),
        watermark + delay,
    )

    revisions = accepted.assign(
        last=np.minimum(new_spans["last"], on_time["first"] - 1)
    )
    spans_by_kind = {
        "count": _clip_and_sum_spans(
            [stored_spans, on_time],
            first_window(prev_max_time - delay - lateness),
            first_window(watermark) - 1,
        ),
        "revision": revisions[revisions["first"] <= revisions["last"]],
        "late": accepted[accepted["first"] > accepted["last"]],
    }
    for kind, spans in spans_by_kind.items():
        if len(spans):
            yield spans.assign(
                kind=kind, first_closed=first_window(prev_max_time - delay)
            )


def _clip_and_sum_spans(
    span_frames: list[pd.DataFrame | None], first: int, last: int | None
) -> pd.DataFrame:
    spans = pd.concat(span_frames, ignore_index=True)
    spans = spans.assign(
        first=spans["first"].clip(lower=first), last=spans["last"].clip(upper=last)
    )
    grouped = spans[spans["first"] <= spans["last"]].groupby(
        ["name", "first", "last"], as_index=False, sort=False
    )
    return grouped["cnt"].sum().assign(seq=0)
