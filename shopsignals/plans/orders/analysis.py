"""Payment timeout analysis of order events. Only the exact event types ``create`` and ``pay`` are considered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    format_string,
    greatest,
    least,
    percentile_approx,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shopsignals.functions.filters import null_if_empty, all_not_null
from shopsignals.functions.times import (
    Duration,
    floor_div,
    to_micros,
    add_duration,
    seconds_between,
    format_utc,
    window_end,
)
from shopsignals.operators.patterns import match_followed_by, match_requests_to_replies

PAYMENT_TIMEOUT = "15 minutes"

TIMEOUTS_SCHEMA = "create_seq bigint, order_id bigint, status string, create_ts timestamp, pay_ts timestamp, deadline_ts timestamp"

_STATUS_DESCRIPTIONS = {
    "paid": "was paid",
    "paid_late": "was paid late",
    "timeout": "timed out",
    "pay_without_create": "was paid without being created",
}
# The percentile rank error is at most 1 / accuracy of an hour's order count.
_PERCENTILE_ACCURACY = 10_000


def is_create() -> Column:
    return col("event_type") == "create"


def is_pay() -> Column:
    return col("event_type") == "pay"


def filter_create_and_pay_events(orders: DataFrame) -> DataFrame:
    return orders.filter(
        (is_create() | is_pay()) & all_not_null("order_id", "event_ts")
    )


def order_timeouts(orders: DataFrame, within: Duration = PAYMENT_TIMEOUT) -> DataFrame:
    """Return one row per create event: ``paid`` if the next payment is before the deadline, otherwise ``timeout``."""
    return to_order_timeouts(
        match_followed_by(
            filter_create_and_pay_events(orders),
            ["order_id"],
            is_create(),
            is_pay(),
            within,
        )
    )


def to_order_timeouts(create_events_df: DataFrame) -> DataFrame:
    """Convert create events with ``in_time``, ``next_ts`` and ``deadline_ts`` to the ``order_timeouts`` schema."""
    is_paid_on_time = col("in_time")
    return create_events_df.select(
        col("seq").alias("create_seq"),
        "order_id",
        when(is_paid_on_time, "paid").otherwise("timeout").alias("status"),
        col("event_ts").alias("create_ts"),
        when(is_paid_on_time, col("next_ts")).alias("pay_ts"),
        "deadline_ts",
    )


def order_notices(timeouts_df: DataFrame) -> DataFrame:
    """Build a support notice for each ``order_timeouts`` row, timestamped when its status was determined."""
    decided_ts = coalesce("pay_ts", "deadline_ts")
    return timeouts_df.select(
        "create_seq",
        "order_id",
        "status",
        decided_ts.alias("decided_ts"),
        _format_notice(decided_ts),
    )


def build_outcome_notices(
    outcomes_df: DataFrame, within: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Build a notice for each ``order_outcomes`` row, labelled ``pay`` if paid on time and ``timeout`` otherwise."""
    status = col("status")
    decided_ts = when(status == "timeout", add_duration("create_ts", within)).otherwise(
        greatest("create_ts", "pay_ts")
    )
    label = when(status == "paid", "pay").otherwise("timeout").alias("label")
    return outcomes_df.select(
        "open_seq",
        "order_id",
        status,
        label,
        decided_ts.alias("decided_ts"),
        _format_notice(decided_ts),
    )


def _format_notice(decided_ts: Column) -> Column:
    description = coalesce(
        *(
            when(col("status") == status, text)
            for status, text in _STATUS_DESCRIPTIONS.items()
        )
    )
    return format_string(
        "Order %s %s at %s UTC", "order_id", description, format_utc(decided_ts)
    ).alias("msg")


def extract_order_facts(orders: DataFrame) -> DataFrame:
    """Project each create or pay event to the input schema of ``aggregate_order_facts``."""
    return filter_create_and_pay_events(orders).select(
        "order_id",
        when(is_create(), col("event_ts")).alias("create_ts"),
        when(is_pay(), col("event_ts")).alias("pay_ts"),
        when(is_pay(), col("seq")).alias("pay_seq"),
        when(is_pay(), null_if_empty("tx_id")).alias("tx_id"),
    )


def aggregate_order_facts(facts_df: DataFrame) -> DataFrame:
    """Return each order's earliest creation time and first payment. The output can be re-aggregated."""
    first_payment = F.min(
        when(all_not_null("pay_ts"), struct("pay_ts", "pay_seq", "tx_id"))
    )
    return facts_df.groupBy("order_id").agg(
        F.min("create_ts").alias("create_ts"),
        F.min("pay_ts").alias("pay_ts"),
        first_payment["pay_seq"].alias("pay_seq"),
        first_payment["tx_id"].alias("tx_id"),
    )


def derive_final_status(within: Duration) -> Column:
    """Derive an order's status from ``create_ts`` and ``pay_ts``, assuming no more events will arrive."""
    return (
        when(col("create_ts").isNull(), "pay_without_create")
        .when(col("pay_ts").isNull(), "timeout")
        .when(col("pay_ts") < add_duration("create_ts", within), "paid")
        .otherwise("paid_late")
    )


def payment_status_route() -> Column:
    """Return a row's output route, ``paid`` or ``attention``, based on its ``status``."""
    return when(col("status") == "paid", "paid").otherwise("attention")


def order_status(orders: DataFrame, within: Duration = PAYMENT_TIMEOUT) -> DataFrame:
    """Classify each order as ``paid``, ``paid_late``, ``timeout`` or ``pay_without_create``."""
    return aggregate_order_facts(extract_order_facts(orders)).select(
        "order_id",
        derive_final_status(within).alias("status"),
        "create_ts",
        "pay_ts",
        add_duration("create_ts", within).alias("deadline_ts"),
    )


def order_outcomes(orders: DataFrame, within: Duration = PAYMENT_TIMEOUT) -> DataFrame:
    """Return the outcomes that a streaming monitor would emit, clearing an order's state after each one.

    A create event waits for a payment until its deadline; a payment waits only for a create event with the
    same timestamp. So unlike in ``order_status``, an overdue payment yields ``timeout`` followed by
    ``pay_without_create``, and only a payment exactly at the deadline is ``paid_late``.
    """
    return to_order_outcomes(
        match_requests_to_replies(
            filter_create_and_pay_events(orders), ["order_id"], is_pay(), within
        ),
        within,
    )


def to_order_outcomes(matches_df: DataFrame, within: Duration) -> DataFrame:
    """Convert the opening event of each match, with ``is_reply`` and ``closed_ts``, to the ``order_outcomes`` schema."""
    is_paid_first = col("is_reply")
    opened_ts = col("event_ts")
    closed_ts = col("closed_ts")
    return (
        matches_df.withColumn(
            "create_ts", when(is_paid_first, closed_ts).otherwise(opened_ts)
        )
        .withColumn("pay_ts", when(is_paid_first, opened_ts).otherwise(closed_ts))
        .select(
            col("seq").alias("open_seq"),
            "order_id",
            derive_final_status(within).alias("status"),
            "create_ts",
            "pay_ts",
        )
    )


def compute_open_order_backlog(
    orders: DataFrame, within: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Count the orders awaiting payment at each minute boundary, omitting minutes with none."""
    micros_per_minute = to_micros("1 minute")
    open_micros = unix_micros("create_ts")
    close_micros = unix_micros(least("pay_ts", "deadline_ts"))
    first_minute = floor_div(open_micros - 1, micros_per_minute) + 1
    last_minute = floor_div(close_micros - 1, micros_per_minute)
    return (
        order_status(orders, within)
        .filter(first_minute <= last_minute)
        .groupBy(first_minute.alias("first"), last_minute.alias("last"))
        .count()
        .select(explode(sequence("first", "last")).alias("minute"), "count")
        .groupBy(timestamp_micros(col("minute") * micros_per_minute).alias("minute_ts"))
        .agg(F.sum("count").alias("open_orders"))
    )


def estimate_time_to_pay(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of the seconds from creation to first payment, per hour of creation."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    latency_percentiles = percentile_approx(
        seconds_between("create_ts", "pay_ts"),
        list(quantiles.values()),
        _PERCENTILE_ACCURACY,
    )
    return (
        order_status(orders)
        .filter(all_not_null("create_ts", "pay_ts"))
        .groupBy(window_end("create_ts", "1 hour"))
        .agg(
            count("*").alias("order_count"),
            *(
                latency_percentiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
