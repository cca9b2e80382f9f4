"""Streaming matching of payments with receipts. Either stream may run ahead of the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.times import Duration, add_duration
from shopsignals.plans.orders.analysis import is_pay
from shopsignals.plans.payments import analysis
from shopsignals.plans.payments.analysis import (
    MATCH_LOWER_BOUND,
    PAY_WAIT,
    RECEIPT_WAIT,
    MATCH_UPPER_BOUND,
    is_matchable,
)
from shopsignals.sources.feeds import ORDERS, RECEIPTS
from shopsignals.streaming import missed
from shopsignals.streaming.clock import (
    IN_ORDER_DELAY,
    to_watermark_time,
    from_watermark_time,
    is_end_marker,
    require_arrival_order,
    apply_watermark,
)
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.patterns import (
    SALT_BUCKETS,
    extract_queued_events,
    track_fifo_queues,
)
from shopsignals.streaming.replay import replay_logs
from shopsignals.streaming.state import MicroBatch, publish_in_event_time
from shopsignals.workspace import cached

PAIRS_SCHEMA = (
    "tx_id string, pay_seq bigint, order_id bigint, pay_ts timestamp, "
    "receipt_seq bigint, pay_channel string, receipt_ts timestamp"
)
RECONCILIATION_SCHEMA = f"status string, {PAIRS_SCHEMA}"


def start_match_payments(
    orders: DataFrame,
    receipts: DataFrame,
    output: StreamOutput,
    lower: Duration = MATCH_LOWER_BOUND,
    upper: Duration = MATCH_UPPER_BOUND,
    delay: Duration = IN_ORDER_DELAY,
    spread: int = SALT_BUCKETS,
) -> list[StreamingQuery]:
    """Append each payment-receipt pair within the time bounds to ``payment_matches`` as soon as both have arrived.

    Salting distributes even duplicate events across ``spread ** 2`` tasks, each receiving ``1 / spread`` of either side.
    """
    require_arrival_order(orders, receipts)
    orders, receipts = apply_watermark(orders, delay), apply_watermark(receipts, delay)
    join_inputs = (
        df.select(
            *df.drop("event_ts").columns, to_watermark_time("event_ts", "event_ts")
        )
        for df in (orders, receipts)
    )
    pairs = analysis.match_payments(*join_inputs, lower, upper, spread)
    restored_timestamps = {
        name: from_watermark_time(name) for name in ("pay_ts", "receipt_ts")
    }
    close_time = when(is_matchable(), col("event_ts"))
    late_payments = missed.LateEventCapture(
        "payment_matches_late_pays", orders, when(is_pay(), close_time)
    )
    late_receipts = missed.LateEventCapture(
        "payment_matches_late_receipts", receipts, close_time
    )
    return missed.publish(
        pairs.withColumns(restored_timestamps),
        output,
        "payment_matches",
        late_payments,
        late_receipts,
    )


def start_reconcile_payments(
    orders: DataFrame,
    receipts: DataFrame,
    output: StreamOutput,
    pay_wait: Duration = PAY_WAIT,
    receipt_wait: Duration = RECEIPT_WAIT,
    delay: Duration = IN_ORDER_DELAY,
) -> list[StreamingQuery]:
    """Match payments with receipts in FIFO order and write to the three status partitions of ``reconciliation``."""
    require_arrival_order(orders, receipts)
    entries = analysis.build_ledger_entries(
        apply_watermark(orders, delay), apply_watermark(receipts, delay)
    ).filter(is_matchable())
    unmatchable_entries = analysis.build_ledger_entries(orders, receipts).filter(
        ~is_matchable() & ~is_end_marker()
    )
    shards = output.shards(orders.sparkSession, "reconciliation")

    def write_batch(
        micro_batch: MicroBatch, released: DataFrame, unmatchable_df: DataFrame
    ) -> None:
        queued_entries = extract_queued_events(released, "tx_id", "is_pay")
        ledger = (
            queued_entries.withColumn("order_id", col("order_id").cast("bigint"))
            .select(unmatchable_df.columns)
            .union(unmatchable_df)
        )
        deadline = coalesce(
            add_duration("pay_ts", pay_wait), add_duration("receipt_ts", receipt_wait)
        )
        is_pending = (
            (col("status") != "matched")
            & (col("tx_id") != "")
            & (deadline >= micro_batch.watermark)
        )
        with cached(ledger):
            outcomes = analysis.reconcile_payments_fifo(
                ledger, pay_wait, receipt_wait
            ).filter(~is_pending.eqNullSafe(True))
            output.append(
                outcomes, "reconciliation", micro_batch.batch_id, route_by="status"
            )

    # order_id is nullable, so it is stored in state as a string.
    state_input = entries.withColumn("order_id", col("order_id").cast("string"))
    queue_stream = track_fifo_queues(
        state_input, "tx_id", "is_pay", pay_wait, receipt_wait, shards
    )
    return publish_in_event_time(
        entries,
        output,
        "reconciliation",
        write_batch,
        queue_stream,
        unmatchable_entries,
    )


def stream_match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order and receipt logs and return the payment-receipt pairs within the time bounds."""
    output = replay_logs(spark, data_dir, start_match_payments, ORDERS, RECEIPTS)
    return output.read(spark, "payment_matches", PAIRS_SCHEMA)


def stream_reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order and receipt logs and return one-to-one matches plus unmatched records from either side."""
    output = replay_logs(spark, data_dir, start_reconcile_payments, ORDERS, RECEIPTS)
    return output.read(spark, "reconciliation", RECONCILIATION_SCHEMA)
