"""Keyed state for logic that Spark's built-in stateful operators cannot express.

Spark manages the state, watermark and timers (``applyInPandasWithState``). Each Python call costs milliseconds,
so keys are hashed into *shards*, and one vectorized call processes a shard's rows. A micro-batch only processes
shards that receive rows or whose timer has expired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import timestamp_literal
from shopsignals.streaming.clock import WATERMARK_OFFSET, never_late_time
from shopsignals.streaming.output import StreamOutput

# Takes a shard's rows older than the watermark, and the watermark. Returns (results, pending rows to keep in state).
EventTimeHandler = Callable[[pd.DataFrame, int], tuple[pd.DataFrame, pd.DataFrame]]

_ARROW_BATCHES_PER_MERGE = 100
_NULL_FILL_VALUES = {"bigint": 0, "boolean": False, "string": ""}


def epoch_time() -> Column:
    """Return ``event_ts`` as a ``time`` column in epoch microseconds, avoiding the range limits of pandas timestamps."""
    return unix_micros("event_ts").alias("time")


def with_event_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("event_ts", timestamp_micros("time"))


def combine(df: DataFrame, **aggregates: str) -> DataFrame:
    """Partially aggregate each partition (a map-side combine), grouping by all columns not in ``aggregates``."""
    columns = df.columns
    group_keys = [name for name in columns if name not in aggregates]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _ARROW_BATCHES_PER_MERGE)):
            aggregated = (
                pa.Table.from_batches(chunk)
                .group_by(group_keys, use_threads=False)
                .aggregate(list(aggregates.items()))
            )
            yield from aggregated.rename_columns([*group_keys, *aggregates]).select(
                columns
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema.toNullable())


def apply_with_sharded_state(
    df: DataFrame,
    shard: Column,
    func: Callable,
    output_schema: str,
    timers: bool = False,
) -> DataFrame:
    """Call ``func(key, arrivals, state)`` for each ``shard``. The state holds a serialized table and a timestamp."""
    timeout = (
        GroupStateTimeout.EventTimeTimeout if timers else GroupStateTimeout.NoTimeout
    )
    grouped = df.select(
        "*", shard.alias("shard"), *([never_late_time()] if timers else [])
    ).groupBy("shard")
    return grouped.applyInPandasWithState(
        func, output_schema, "rows binary, time bigint", "append", timeout
    )


def load(state: GroupState) -> tuple[pd.DataFrame | None, int | None]:
    serialized, time = state.getOption or (None, None)
    return (
        None
        if serialized is None
        else pa.ipc.deserialize_pandas(serialized, use_threads=False)
    ), time


def save_state(state: GroupState, pdf: pd.DataFrame, time: int = 0) -> None:
    state.update(
        (
            pa.ipc.serialize_pandas(pdf, nthreads=1, preserve_index=False).to_pybytes(),
            int(time),
        )
    )


def save_compressed_state(state: GroupState, pdf: pd.DataFrame, time: int = 0) -> None:
    """Like ``save_state``, but compressed for large shards: Spark resends the state to Python with each input chunk."""
    table = pa.Table.from_pandas(pdf, nthreads=1, preserve_index=False)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(), int(time)))


def get_watermark(state: GroupState) -> int:
    return state.getCurrentWatermarkMs() * 1_000 - WATERMARK_OFFSET


def set_event_time_timeout(state: GroupState, time: int) -> None:
    """Set a timeout that fires once the watermark has advanced and is past ``time``."""
    state.setTimeoutTimestamp(
        max((int(time) + WATERMARK_OFFSET) // 1_000, state.getCurrentWatermarkMs())
    )


def track_previous_max_time(events_df: DataFrame) -> DataFrame:
    """For each batch with timestamped events, except the first, emit the maximum ``time`` of all earlier batches."""

    def update_max_time(
        _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        max_times = [int(pdf["time"].max()) for pdf in arrivals]
        if state.exists:
            max_times.append(state.get[1])
            yield pd.DataFrame({"time": max_times[-1:]})
        state.update((None, max(max_times)))

    times_df = events_df.where(all_not_null("event_ts")).select(
        lit(0).alias("log"), epoch_time()
    )
    return apply_with_sharded_state(
        combine(times_df, time="max"), col("log"), update_max_time, "time bigint"
    )


def process_in_event_time(
    df: DataFrame,
    shard: Column,
    rule: EventTimeHandler,
    patience: int = 0,
    extra_schema: str = "",
) -> DataFrame:
    """Buffer rows until the watermark passes their ``time``, then pass each shard's rows to ``rule``.

    ``df`` must derive from ``apply_watermark``, and only its string columns may be null. Rows that ``rule``
    returns as pending are marked ``seen`` and trigger a timeout ``patience`` microseconds after their time. Results
    have the input columns plus those in ``extra_schema``. Pass the returned stream to ``publish_in_event_time``.
    """
    result_schema = ", ".join(
        filter(None, [df.schema.toNullable().toDDL(), "seen boolean", extra_schema])
    )
    blank = {
        field.name: [_NULL_FILL_VALUES[field.dataType.simpleString()]]
        for field in StructType.fromDDL(result_schema)
    }
    update_func = partial(
        _update_state, columns=df.columns, blank=blank, rule=rule, patience=patience
    )
    return apply_with_sharded_state(
        df,
        shard,
        update_func,
        f"{result_schema}, is_result boolean, watermark bigint",
        timers=True,
    )


def _update_state(
    _: tuple,
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
    columns: list,
    blank: dict,
    rule: EventTimeHandler,
    patience: int,
) -> Iterator[pd.DataFrame]:
    watermark, (buffered, previous_watermark) = get_watermark(state), load(state)
    on_time = (
        []
        if state.hasTimedOut
        else [pdf.loc[pdf["time"] >= watermark, columns] for pdf in arrivals]
    )
    rows = pd.concat(
        [buffered, *(pdf.assign(seen=False) for pdf in on_time)], ignore_index=True
    )
    # Always emit the watermark so that publish_in_event_time can identify the late events dropped here.
    yield pd.DataFrame(blank).assign(is_result=False, watermark=watermark)

    is_ready = rows["time"] < watermark
    if watermark != previous_watermark and is_ready.any():
        results, pending = rule(rows[is_ready], watermark)
        rows = pd.concat([pending.assign(seen=True), rows[~is_ready]])
        if len(results):
            yield results[list(blank)].assign(is_result=True, watermark=watermark)
    if len(rows):
        save_state(state, rows, watermark)
        set_event_time_timeout(state, np.min(rows["time"] + patience * rows["seen"]))
    else:
        state.remove()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. When it ends, all rows older than ``watermark`` have been passed to the handler."""

    batch_id: int
    watermark: Column


def publish_in_event_time(
    arrivals: DataFrame,
    output: StreamOutput,
    job_name: str,
    publish: Callable[..., None],
    *results: DataFrame,
) -> list[StreamingQuery]:
    """Call ``publish(micro_batch, *results)`` for each batch, and append late ``arrivals`` to ``<job_name>_late``.

    The first of ``results`` must come from ``process_in_event_time`` over all ``arrivals``; the rest can be any streams.
    """

    def process_batch(
        batch_id: int, input_df: DataFrame, *batch_dfs: DataFrame
    ) -> None:
        result_dfs = [
            df.where("is_result") if "is_result" in df.columns else df
            for df in batch_dfs
        ]
        stats_df = (
            batch_dfs[0]
            .select("watermark")
            .unionByName(input_df.select(epoch_time()), allowMissingColumns=True)
        )
        for df in result_dfs:
            stats_df = stats_df.unionByName(
                df.select(lit(True).alias("any_result")), allowMissingColumns=True
            )
        watermark, min_time, has_results = stats_df.agg(
            F.max("watermark"), F.min("time"), F.max("any_result")
        ).first()
        if watermark is not None and min_time is not None and min_time < watermark:
            output.append(
                input_df.where(col("event_ts") < timestamp_literal(watermark)),
                f"{job_name}_late",
                batch_id,
            )
        if has_results:
            publish(
                MicroBatch(batch_id, timestamp_literal(watermark)),
                *(df.drop("is_result", "watermark") for df in result_dfs),
            )

    return output.for_each_batch_of([arrivals, *results], job_name, process_batch)
