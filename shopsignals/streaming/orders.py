"""Streaming order monitoring."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, add_duration
from shopsignals.operators import patterns
from shopsignals.operators.joins import lookup_join
from shopsignals.plans.orders import analysis
from shopsignals.plans.orders.analysis import (
    TIMEOUTS_SCHEMA,
    PAYMENT_TIMEOUT,
    filter_create_and_pay_events,
    is_create,
    is_pay,
)
from shopsignals.sources.feeds import ORDERS
from shopsignals.streaming.clock import (
    IN_ORDER_DELAY,
    to_watermark_time,
    require_arrival_order,
    apply_watermark,
)
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.patterns import (
    SALT_BUCKETS,
    match_followed_by,
    extract_request_reply_events,
    track_request_replies,
)
from shopsignals.streaming.replay import replay_logs
from shopsignals.streaming.state import MicroBatch, publish_in_event_time, with_event_ts

OUTCOMES_SCHEMA = "open_seq bigint, order_id bigint, status string, create_ts timestamp, pay_ts timestamp"
NOTICES_SCHEMA = "open_seq bigint, order_id bigint, status string, label string, decided_ts timestamp, msg string"


def start_drop_redeliveries(
    orders: DataFrame, output: StreamOutput, delay: Duration = "1 minute"
) -> list[StreamingQuery]:
    """Deduplicate order events, appending each first occurrence to ``order_events`` in the batch it arrives in.

    An event stays in state for the watermark delay. One that arrives later cannot be distinguished from a duplicate
    and is written to ``order_events_late``. This uses an aggregation rather than ``dropDuplicates``, which keeps an
    arbitrary duplicate within a batch and shuffles all duplicates to one task.
    """
    require_arrival_order(orders)
    events_df = apply_watermark(orders, delay).filter(all_not_null("order_id"))
    grouped_events = events_df.select(
        "*", to_watermark_time(add_duration("event_ts", IN_ORDER_DELAY))
    ).groupBy(*ORDERS.fields, "event_ts", "due")
    first_arrivals_df = grouped_events.agg(F.min("seq").alias("seq")).select(
        "seq", "event_ts"
    )

    def route_events(
        batch_id: int, batch_df: DataFrame, batch_first_arrivals_df: DataFrame
    ) -> None:
        output.append(
            batch_df.join(batch_first_arrivals_df, "seq", "left_semi"),
            "order_events",
            batch_id,
        )
        late_df = lookup_join(
            batch_df,
            batch_first_arrivals_df.select("event_ts").distinct(),
            ["event_ts"],
            "left_anti",
        )
        output.append(late_df.select(batch_df.columns), "order_events_late", batch_id)

    return output.for_each_batch_of(
        [events_df, first_arrivals_df], "order_events", route_events, mode="update"
    )


def start_order_timeouts(
    orders: DataFrame,
    output: StreamOutput,
    within: Duration = PAYMENT_TIMEOUT,
    delay: Duration = IN_ORDER_DELAY,
    spread: int = SALT_BUCKETS,
) -> list[StreamingQuery]:
    """Append each create event to the paid or timed-out output under ``order_timeouts`` once its status is final."""
    require_arrival_order(orders)
    events_df = filter_create_and_pay_events(apply_watermark(orders, delay))
    shards = output.shards(orders.sparkSession, "order_timeouts")

    def write_outcomes(micro_batch: MicroBatch, resolved_df: DataFrame) -> None:
        timestamp_columns = {
            "next_ts": timestamp_micros("next_time"),
            "deadline_ts": add_duration("event_ts", within),
        }
        outcomes_df = analysis.to_order_timeouts(
            with_event_ts(resolved_df).withColumns(timestamp_columns)
        )
        output.append(
            outcomes_df, "order_timeouts", micro_batch.batch_id, route_by="status"
        )

    creates_df = match_followed_by(
        events_df, ["order_id"], is_create(), is_pay(), within, shards, spread
    )
    return publish_in_event_time(
        events_df, output, "order_timeouts", write_outcomes, creates_df
    )


def start_order_status(
    orders: DataFrame,
    output: StreamOutput,
    within: Duration = PAYMENT_TIMEOUT,
    delay: Duration = IN_ORDER_DELAY,
) -> list[StreamingQuery]:
    """Append each outcome once a payment or timeout resolves it, routing paid orders separately from all others."""

    def add_route(outcomes_df: DataFrame) -> DataFrame:
        return outcomes_df.withColumn("route", analysis.payment_status_route())

    return _start_order_tracking(
        orders, output, "order_outcomes", add_route, "route", within, delay
    )


def start_order_notices(
    orders: DataFrame,
    output: StreamOutput,
    within: Duration = PAYMENT_TIMEOUT,
    delay: Duration = IN_ORDER_DELAY,
) -> list[StreamingQuery]:
    """Append a human-readable notice to ``order_notices`` for every outcome, labeled ``pay`` or ``timeout``."""

    def build_notices(outcomes_df: DataFrame) -> DataFrame:
        return analysis.build_outcome_notices(outcomes_df, within)

    return _start_order_tracking(
        orders, output, "order_notices", build_notices, "label", within, delay
    )


def _start_order_tracking(
    orders: DataFrame,
    output: StreamOutput,
    table: str,
    format_outcomes: Callable[[DataFrame], DataFrame],
    route_by: str,
    within: Duration,
    delay: Duration,
) -> list[StreamingQuery]:
    require_arrival_order(orders)
    events_df = filter_create_and_pay_events(apply_watermark(orders, delay))

    def write_outcomes(micro_batch: MicroBatch, released_df: DataFrame) -> None:
        matches_df = patterns.match_requests_to_replies(
            extract_request_reply_events(released_df),
            ["order_id"],
            col("is_reply"),
            within,
        )
        is_pending = (
            col("closed_ts").isNull()
            & ~col("is_reply")
            & (add_duration("event_ts", within) >= micro_batch.watermark)
        )
        outcomes_df = analysis.to_order_outcomes(matches_df.filter(~is_pending), within)
        output.append(
            format_outcomes(outcomes_df), table, micro_batch.batch_id, route_by
        )

    stateful_df = track_request_replies(
        events_df,
        "order_id",
        is_pay(),
        within,
        output.shards(orders.sparkSession, table),
    )
    return publish_in_event_time(events_df, output, table, write_outcomes, stateful_df)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order log and return the deduplicated order events."""
    output = replay_logs(spark, data_dir, start_drop_redeliveries, ORDERS)
    return output.read(spark, "order_events", ORDERS.event_schema)


def stream_order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order log and return each create event classified as paid or timed out."""
    return replay_logs(spark, data_dir, start_order_timeouts, ORDERS).read(
        spark, "order_timeouts", TIMEOUTS_SCHEMA
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order log and return every outcome in each order's lifecycle."""
    return replay_logs(spark, data_dir, start_order_status, ORDERS).read(
        spark, "order_outcomes", OUTCOMES_SCHEMA
    )


def stream_order_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order log and return a notice for every order outcome."""
    return replay_logs(spark, data_dir, start_order_notices, ORDERS).read(
        spark, "order_notices", NOTICES_SCHEMA
    )
