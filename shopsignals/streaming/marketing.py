"""Streaming marketing channel counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.times import Duration
from shopsignals.operators.windows import SlidingWindow
from shopsignals.plans.marketing.analysis import (
    CHANNEL_BEHAVIOR_KEYS,
    WINDOW_SIZE,
    WINDOW_SLIDE,
    is_engagement,
    with_window_start,
)
from shopsignals.sources.feeds import MARKETING
from shopsignals.streaming.clock import IN_ORDER_DELAY
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.replay import replay_logs
from shopsignals.streaming.sliding import start_sliding_counts

COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, channel string, behavior string, cnt bigint"


def start_channel_counts(
    marketing: DataFrame,
    output: StreamOutput,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    delay: Duration = IN_ORDER_DELAY,
) -> list[StreamingQuery]:
    """Append counts per channel and behavior to ``channel_counts`` as each sliding window closes."""
    window = SlidingWindow.of(size, slide)
    add_window_start = partial(with_window_start, size=size)
    return start_sliding_counts(
        marketing,
        output,
        "channel_counts",
        CHANNEL_BEHAVIOR_KEYS,
        window,
        delay,
        is_engagement(),
        add_window_start,
    )


def stream_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the marketing log and count by channel and behavior over one-day windows sliding every five seconds."""
    return replay_logs(spark, data_dir, start_channel_counts, MARKETING).read(
        spark, "channel_counts", COUNTS_SCHEMA
    )
