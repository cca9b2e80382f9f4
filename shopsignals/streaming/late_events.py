"""Route late events to side tables upstream of the streaming jobs, so that none is silently dropped.

Lateness is determined from the events that arrived earlier, so the split does not depend on batch boundaries.
A job that reads a feed's on-time table with the same watermark delay never receives a late event.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.times import Duration, add_duration, seconds_between
from shopsignals.operators.lateness import add_watermarks
from shopsignals.sources.feeds import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    ORDERS,
    RECEIPTS,
    Feed,
)
from shopsignals.streaming.clock import (
    IN_ORDER_DELAY,
    is_end_marker,
    require_arrival_order,
)
from shopsignals.streaming.logins import WATERMARK_DELAY as LOGIN_DELAY
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.replay import replay_logs
from shopsignals.streaming.state import track_previous_max_time
from shopsignals.workspace import cached

# The entity key column of each feed, reported as event_key.
_EVENT_KEYS = {
    LOGINS: "user_id",
    ORDERS: "order_id",
    RECEIPTS: "tx_id",
    AD_CLICKS: "user_id",
    BEHAVIOR: "user_id",
}


def split_late_events(
    events_df: DataFrame, feed: Feed, output: StreamOutput, delay: Duration
) -> list[StreamingQuery]:
    """Append each timestamped event to ``FEED_on_time``, or to ``FEED_late`` if it lags by ``delay`` or more.

    A late event is stored with ``newest_ts``, the maximum event time seen before it arrived.
    """
    require_arrival_order(events_df)
    input_df = events_df.filter(~is_end_marker())

    def split_batch(
        batch_id: int, batch_df: DataFrame, previous_max_df: DataFrame
    ) -> None:
        is_late = (col("event_ts") <= col("watermark")).eqNullSafe(True)
        with cached(
            add_watermarks(
                batch_df, delay, previous_max_df.agg(F.max("time")).first()[0]
            )
        ) as watermarked_df:
            late_df = watermarked_df.filter(is_late).select(
                *batch_df.columns, add_duration("watermark", delay).alias("newest_ts")
            )
            output.append(late_df, f"{feed.name}_late", batch_id)
            output.append(
                watermarked_df.filter(~is_late).drop("watermark"),
                f"{feed.name}_on_time",
                batch_id,
            )

    return output.for_each_batch_of(
        [input_df, track_previous_max_time(input_df)], f"{feed.name}_late", split_batch
    )


def start_late_events(
    logins: DataFrame,
    orders: DataFrame,
    receipts: DataFrame,
    clicks: DataFrame,
    behavior: DataFrame,
    output: StreamOutput,
    login_delay: Duration = LOGIN_DELAY,
    order_delay: Duration = IN_ORDER_DELAY,
    receipt_delay: Duration = IN_ORDER_DELAY,
    click_delay: Duration = IN_ORDER_DELAY,
    behavior_delay: Duration = IN_ORDER_DELAY,
) -> list[StreamingQuery]:
    """Split each of the five feeds into ``FEED_on_time`` and ``FEED_late``, using a separate watermark per feed."""
    streams = logins, orders, receipts, clicks, behavior
    delays = login_delay, order_delay, receipt_delay, click_delay, behavior_delay
    feed_inputs = zip(streams, _EVENT_KEYS, delays)
    return [
        query
        for events_df, feed, delay in feed_inputs
        for query in split_late_events(events_df, feed, output, delay)
    ]


def read_late_events(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return the union of the late events of all five feeds, with each event's lag in seconds."""

    def read_late_table(feed: Feed, key_col: str) -> DataFrame:
        return output.read(
            spark, f"{feed.name}_late", f"{feed.event_schema}, newest_ts timestamp"
        ).select(
            lit(feed.table).alias("source_table"),
            "seq",
            col(key_col).cast("string").alias("event_key"),
            "event_ts",
            "newest_ts",
            seconds_between("event_ts", "newest_ts").alias("lag_seconds"),
        )

    return reduce(
        lambda acc, df: acc.union(df),
        map(read_late_table, _EVENT_KEYS, _EVENT_KEYS.values()),
    )


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the five logs and return the events that were late for their feed's watermark."""
    return read_late_events(
        spark,
        replay_logs(spark, data_dir, start_late_events, *_EVENT_KEYS, fit_delay=False),
    )
