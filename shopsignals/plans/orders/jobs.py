"""Entry points for the order analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shopsignals.functions.times import Duration
from shopsignals.operators.lateness import NO_LATENESS, add_watermarks
from shopsignals.plans.orders import analysis
from shopsignals.plans.orders.analysis import PAYMENT_TIMEOUT
from shopsignals.plans.orders.incremental import OrderBook
from shopsignals.plans.orders.repair import OutcomeStore
from shopsignals.sinks.tables import write_table
from shopsignals.sources.feeds import ORDERS
from shopsignals.sources.loads import BACKFILL_LOADS, read_loads
from shopsignals.sources.readers import read_events, read_log, table_path
from shopsignals.workspace import create_scratch_dir


def run_order_timeouts(
    spark: SparkSession, source: str, output: str, within: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Route each order creation event to the paid or timed-out output under ``order_timeouts``."""
    outcomes = analysis.order_timeouts(read_events(spark, ORDERS, source), within)
    return write_table(outcomes, output, "order_timeouts", route_by="status")


def run_order_status(
    spark: SparkSession, source: str, output: str, within: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Classify each order and write paid orders and all others to separate outputs under ``order_status``."""
    statuses = analysis.order_status(read_events(spark, ORDERS, source), within)
    routed = statuses.withColumn("route", analysis.payment_status_route())
    return write_table(routed, output, "order_status", route_by="route").drop("route")


def run_merge_order_status(
    spark: SparkSession,
    source: str,
    output: str,
    within: Duration = PAYMENT_TIMEOUT,
    loads: int = 1,
) -> DataFrame:
    """Merge a table of new order events into ``order_book`` in one or more batches."""
    order_book = OrderBook(spark, output, within)
    for batch in read_loads(spark, ORDERS, source, loads):
        order_book.merge(batch)
    return order_book.read()


def run_repair_order_timeouts(
    spark: SparkSession, source: str, output: str, within: Duration = PAYMENT_TIMEOUT
) -> DataFrame:
    """Store the outcomes computed from on-time events, apply the late events, and return the corrections.

    An event is late if one with a later timestamp arrived before it. Both on-time and late events
    are written under ``order_arrivals``.
    """
    watermarked_events = add_watermarks(read_events(spark, ORDERS, source), NO_LATENESS)
    arrival_status = when(col("watermark") > col("event_ts"), "late").otherwise(
        "on_time"
    )
    events = write_table(
        watermarked_events.withColumn("arrival", arrival_status).drop("watermark"),
        output,
        "order_arrivals",
        "arrival",
    )
    on_time_events, late_events = (
        events.filter(col("arrival") == status) for status in ("on_time", "late")
    )
    store = OutcomeStore(spark, output, within)
    store.record(on_time_events)
    store.repair(on_time_events, late_events)
    return store.corrections.read()


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each order creation event was followed by a payment within 15 minutes."""
    return run_order_timeouts(
        spark, table_path(data_dir, ORDERS), create_scratch_dir(spark, "orders")
    )


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status of each order."""
    return run_order_status(
        spark, table_path(data_dir, ORDERS), create_scratch_dir(spark, "orders")
    )


def order_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable notice for each paid or timed-out order."""
    return analysis.order_notices(
        analysis.order_timeouts(read_log(spark, ORDERS, data_dir))
    )


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming order monitor's expected output from the stored log, for auditing."""
    return analysis.order_outcomes(read_log(spark, ORDERS, data_dir))


def merge_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the order table by merging the full log in batches, and return the result."""
    output = create_scratch_dir(spark, "orders")
    return run_merge_order_status(
        spark, table_path(data_dir, ORDERS), output, loads=BACKFILL_LOADS
    )


def repair_order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections that late events make to the stored order outcomes."""
    return run_repair_order_timeouts(
        spark, table_path(data_dir, ORDERS), create_scratch_dir(spark, "orders")
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of orders awaiting payment for each minute."""
    return analysis.compute_open_order_backlog(read_log(spark, ORDERS, data_dir))


def approx_time_to_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hourly percentiles of time to payment."""
    return analysis.estimate_time_to_pay(read_log(spark, ORDERS, data_dir))
