"""Capture the late events that Spark's built-in streaming aggregations and joins drop.

Spark only reports how many it dropped. With ``StreamOutput.keep_late``, a job's input runs in the same query as its
stateful operator, so both see the same batches and watermarks, and late events are written to a side table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from shopsignals.streaming.clock import WATERMARK_OFFSET
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.state import (
    combine,
    epoch_time,
    apply_with_sharded_state,
    get_watermark,
)


@dataclass(frozen=True)
class LateEventCapture:
    """A feed's watermarked ``events``, and the ``table`` for those that arrive after their first window has closed.

    ``events`` must come from ``apply_watermark``. ``closes`` is the end of an event's first window, or null for
    an event that the job ignores.
    """

    table: str
    events: DataFrame
    closes: Column


def publish(
    results_df: DataFrame, output: StreamOutput, table: str, *captures: LateEventCapture
) -> list[StreamingQuery]:
    """Append ``results_df`` to a table exactly once, and capture late events if ``output.keep_late`` is set."""
    if not output.keep_late:
        return output.publish(results_df, table)
    return for_each_batch(
        results_df,
        output,
        table,
        lambda batch_id, batch_df: output.append(batch_df, table, batch_id),
        *captures,
    )


def for_each_batch(
    results_df: DataFrame,
    output: StreamOutput,
    job_name: str,
    process_batch: Callable[[int, DataFrame], None],
    *captures: LateEventCapture,
    mode: str = "append",
) -> list[StreamingQuery]:
    """Call ``process_batch(batch_id, batch_df)`` for each batch of results, capturing late events like ``publish``."""
    if not output.keep_late:
        return output.for_each_batch_of([results_df], job_name, process_batch, mode)

    def process_with_late_capture(
        batch_id: int,
        batch_df: DataFrame,
        watermarks_df: DataFrame,
        *input_dfs: DataFrame,
    ) -> None:
        if watermark_row := watermarks_df.first():
            for capture, input_df in zip(captures, input_dfs):
                late_df = input_df.where(
                    unix_micros(capture.closes) <= watermark_row.watermark
                )
                if not late_df.isEmpty():
                    output.append(late_df, capture.table, batch_id)
        process_batch(batch_id, batch_df)

    streams = [capture.events for capture in captures]
    return output.for_each_batch_of(
        [results_df, _get_batch_watermarks(streams), *streams],
        job_name,
        process_with_late_capture,
        mode,
    )


def _get_batch_watermarks(streams: list[DataFrame]) -> DataFrame:
    """For each batch with events, emit the previous batch's ``watermark``, which Spark uses to drop late rows."""

    def emit_previous_watermark(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_watermark = state.get[1] if state.exists else -WATERMARK_OFFSET
        state.update((None, get_watermark(state)))
        # The timeout triggers a call whenever the watermark advances, even in a batch without events.
        state.setTimeoutTimestamp(max(state.getCurrentWatermarkMs(), 1))
        yield pd.DataFrame({"watermark": [previous_watermark]})

    event_times_df = reduce(
        DataFrame.union,
        (df.select(lit(0).alias("log"), epoch_time()) for df in streams),
    )
    return apply_with_sharded_state(
        combine(event_times_df, time="max"),
        col("log"),
        emit_previous_watermark,
        "watermark bigint",
        timers=True,
    )
