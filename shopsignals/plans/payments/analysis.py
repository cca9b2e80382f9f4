"""Match payments to receipts on the exact transaction id.

A receipt's *lag* is its timestamp minus the payment timestamp. A receipt is on time if its lag
is between ``-receipt_wait`` and ``pay_wait``, inclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import (
    Duration,
    subtract_duration,
    add_duration,
    seconds_between,
    to_utc_date,
)
from shopsignals.operators.joins import (
    asof_join,
    asof_timeline,
    band_join,
    lookup_join,
    pair_by_rank,
    pair_first_come,
)
from shopsignals.plans.orders.analysis import (
    PAYMENT_TIMEOUT,
    aggregate_order_facts,
    derive_final_status,
    is_pay,
    extract_order_facts,
)

PAY_WAIT = "5 seconds"
RECEIPT_WAIT = "3 seconds"
MATCH_LOWER_BOUND = "-15 seconds"
MATCH_UPPER_BOUND = "5 seconds"


def is_matchable() -> Column:
    """Check that a payment or receipt has the timestamp and non-empty transaction id required for matching."""
    return all_not_null("event_ts", "tx_id") & (col("tx_id") != "")


def match_payments(
    orders: DataFrame,
    receipts: DataFrame,
    lower: Duration = MATCH_LOWER_BOUND,
    upper: Duration = MATCH_UPPER_BOUND,
    spread: int = 1,
) -> DataFrame:
    """Join payments to receipts on ``tx_id`` where the lag is between ``lower`` and ``upper``; also supports streams."""
    valid_payments = orders.filter(is_pay() & is_matchable()).select(
        "tx_id",
        col("seq").alias("pay_seq"),
        "order_id",
        col("event_ts").alias("pay_ts"),
    )
    valid_receipts = receipts.filter(is_matchable()).select(
        "tx_id",
        col("seq").alias("receipt_seq"),
        "pay_channel",
        col("event_ts").alias("receipt_ts"),
    )
    return band_join(
        valid_payments,
        valid_receipts,
        "tx_id",
        "pay_ts",
        "receipt_ts",
        lower,
        upper,
        spread,
    )


def build_ledger_entries(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and receipts into one event table, with an ``is_pay`` flag to distinguish them."""
    payments = orders.filter(is_pay()).select(
        "seq", "tx_id", "event_ts", lit(True).alias("is_pay"), "order_id"
    )
    return payments.unionByName(
        receipts.withColumn("is_pay", lit(False)), allowMissingColumns=True
    )


def reconcile_payments(
    entries: DataFrame,
    pay_wait: Duration = PAY_WAIT,
    receipt_wait: Duration = RECEIPT_WAIT,
) -> DataFrame:
    """Match each transaction's n-th payment to its n-th receipt if the receipt is on time.

    Every ledger entry appears exactly once: as ``matched``, ``unmatched_pay`` or ``unmatched_receipt``.
    """
    is_on_time = _is_on_time(
        col("left.event_ts"), col("right.event_ts"), pay_wait, receipt_wait
    )
    return _reconcile(entries, pair_by_rank, is_on_time)


def reconcile_payments_by_key(entries: DataFrame) -> DataFrame:
    """Reconcile like ``reconcile_payments`` but with no limit on the lag; intended for complete logs."""
    return _reconcile(entries, pair_by_rank, all_not_null("left", "right"))


def reconcile_payments_fifo(
    entries: DataFrame,
    pay_wait: Duration = PAY_WAIT,
    receipt_wait: Duration = RECEIPT_WAIT,
) -> DataFrame:
    """Match each entry to the oldest pending entry on the other side (FIFO), as a streaming monitor does.

    Unlike pairing by rank, an unmatched entry does not shift the later pairs in its transaction.
    """
    pair_fn = partial(pair_first_come, left_wait=pay_wait, right_wait=receipt_wait)
    return _reconcile(entries, pair_fn, all_not_null("left", "right"))


def _reconcile(
    entries: DataFrame,
    pair_fn: Callable[[DataFrame, str, str], DataFrame],
    is_match: Column,
) -> DataFrame:
    def build_row(pay: Column | None, receipt: Column | None) -> Column:
        return struct(lit(pay).alias("pay"), lit(receipt).alias("receipt"))

    left, right = col("left"), col("right")
    output_rows = when(is_match, array(build_row(left, right))).otherwise(
        array(build_row(left, None), build_row(None, right))
    )
    paired_entries = pair_fn(entries.filter(is_matchable()), "tx_id", "is_pay").select(
        "tx_id", inline(output_rows)
    )
    entry_struct = struct("seq", "event_ts", "order_id", "pay_channel")
    unmatchable_entries = entries.filter(~is_matchable()).select(
        "tx_id",
        when(col("is_pay"), entry_struct).alias("pay"),
        when(~col("is_pay"), entry_struct).alias("receipt"),
    )
    status = when(all_not_null("pay", "receipt"), "matched").when(
        all_not_null("pay"), "unmatched_pay"
    )
    return (
        paired_entries.unionByName(unmatchable_entries)
        .filter(all_not_null("pay") | all_not_null("receipt"))
        .select(
            status.otherwise("unmatched_receipt").alias("status"),
            "tx_id",
            col("pay.seq").alias("pay_seq"),
            "pay.order_id",
            col("pay.event_ts").alias("pay_ts"),
            col("receipt.seq").alias("receipt_seq"),
            "receipt.pay_channel",
            col("receipt.event_ts").alias("receipt_ts"),
        )
    )


def _is_on_time(
    pay_ts: Column, receipt_ts: Column, pay_wait: Duration, receipt_wait: Duration
) -> Column:
    return receipt_ts.between(
        subtract_duration(pay_ts, receipt_wait), add_duration(pay_ts, pay_wait)
    )


def find_payment_exceptions(
    entries: DataFrame,
    pay_wait: Duration = PAY_WAIT,
    receipt_wait: Duration = RECEIPT_WAIT,
) -> DataFrame:
    """Return unreconciled transactions with a reason: a missing or duplicate record, or an early or late receipt."""
    pay_count = col("pay_count")
    receipt_count = col("receipt_count")
    transactions = (
        entries.filter(is_matchable())
        .groupBy("tx_id")
        .agg(
            count_if("is_pay").alias("pay_count"),
            count_if(~col("is_pay")).alias("receipt_count"),
            F.min(when(col("is_pay"), col("event_ts"))).alias("pay_ts"),
            F.min(when(~col("is_pay"), col("event_ts"))).alias("receipt_ts"),
        )
    )
    reason = (
        when(receipt_count == 0, "no_receipt")
        .when(pay_count == 0, "no_payment")
        .when(pay_count > 1, "repeated_payment")
        .when(receipt_count > 1, "repeated_receipt")
        .when(
            col("receipt_ts") < subtract_duration("pay_ts", receipt_wait),
            "receipt_early",
        )
        .when(col("receipt_ts") > add_duration("pay_ts", pay_wait), "receipt_late")
    )
    lag_seconds = seconds_between("pay_ts", "receipt_ts").alias("lag_seconds")
    return transactions.select(
        "tx_id", reason.alias("reason"), pay_count, receipt_count, lag_seconds
    ).filter(all_not_null("reason"))


def summarize_pay_channels_daily(
    orders: DataFrame,
    receipts: DataFrame,
    pay_wait: Duration = PAY_WAIT,
    receipt_wait: Duration = RECEIPT_WAIT,
) -> DataFrame:
    """Aggregate receipt match counts and lag per UTC day and channel, relative to each transaction's first payment."""
    first_payments = (
        orders.filter(is_pay() & is_matchable())
        .groupBy("tx_id")
        .agg(F.min("event_ts").alias("pay_ts"))
    )
    is_on_time = _is_on_time(col("pay_ts"), col("event_ts"), pay_wait, receipt_wait)
    lag_seconds = seconds_between("pay_ts", "event_ts")
    return (
        lookup_join(
            receipts.filter(all_not_null("event_ts")), first_payments, ["tx_id"]
        )
        .groupBy(to_utc_date("event_ts").alias("receipt_day"), "pay_channel")
        .agg(
            count("*").alias("receipt_count"),
            count_if(is_on_time).alias("on_time"),
            count_if(~is_on_time).alias("off_time"),
            count_if(col("pay_ts").isNull()).alias("no_payment"),
            avg(lag_seconds).alias("mean_lag"),
            F.max(lag_seconds).alias("max_lag"),
        )
    )


def build_order_settlement(
    orders: DataFrame,
    receipts: DataFrame,
    within: Duration = PAYMENT_TIMEOUT,
    lower: Duration = MATCH_LOWER_BOUND,
    upper: Duration = MATCH_UPPER_BOUND,
) -> DataFrame:
    """Return each order with its status and the first receipt between ``lower`` and ``upper`` of its first payment."""
    order_facts = aggregate_order_facts(extract_order_facts(orders))
    paid_orders = order_facts.filter(all_not_null("tx_id")).withColumns(
        {"event_ts": add_duration("pay_ts", lower), "seq": col("pay_seq")}
    )
    valid_receipts = receipts.filter(is_matchable())
    timeline = asof_timeline(
        orders.filter(is_pay() & is_matchable()),
        valid_receipts,
        ["tx_id"],
        forward=True,
    )
    joined = asof_join(
        paid_orders, valid_receipts, ["tx_id"], forward=True, timeline=timeline
    )
    matched_receipt = when(
        col("match.event_ts") <= add_duration("pay_ts", upper), col("match")
    )
    return joined.unionByName(
        order_facts.filter(~all_not_null("tx_id")), allowMissingColumns=True
    ).select(
        "order_id",
        derive_final_status(within).alias("status"),
        "create_ts",
        "pay_ts",
        "tx_id",
        matched_receipt.isNotNull().alias("settled"),
        matched_receipt["event_ts"].alias("receipt_ts"),
        matched_receipt["pay_channel"].alias("pay_channel"),
    )
