"""Entry points for the payment analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.functions.times import Duration
from shopsignals.plans.payments import analysis
from shopsignals.plans.payments.analysis import (
    MATCH_LOWER_BOUND,
    PAY_WAIT,
    RECEIPT_WAIT,
    MATCH_UPPER_BOUND,
)
from shopsignals.sinks.tables import write_table
from shopsignals.sources.feeds import ORDERS, RECEIPTS
from shopsignals.sources.readers import read_events, read_log, table_path
from shopsignals.workspace import create_scratch_dir


def run_match_payments(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    lower: Duration = MATCH_LOWER_BOUND,
    upper: Duration = MATCH_UPPER_BOUND,
) -> DataFrame:
    """Join payments to receipts by transaction id within a time range and write the pairs to ``payment_matches``."""
    pairs = analysis.match_payments(
        *_read_orders_and_receipts(spark, orders, receipts), lower, upper
    )
    return write_table(pairs, output, "payment_matches")


def run_reconcile_payments(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    pay_wait: Duration = PAY_WAIT,
    receipt_wait: Duration = RECEIPT_WAIT,
) -> DataFrame:
    """Match payments and receipts one-to-one within the wait limits; write three outputs under ``reconciliation``."""
    entries = analysis.build_ledger_entries(
        *_read_orders_and_receipts(spark, orders, receipts)
    )
    outcomes = analysis.reconcile_payments(entries, pay_wait, receipt_wait)
    return write_table(outcomes, output, "reconciliation", route_by="status")


def run_reconcile_payments_by_key(
    spark: SparkSession, orders: str, receipts: str, output: str
) -> DataFrame:
    """Match payments and receipts by transaction id only; write three outputs under ``reconciliation_by_key``."""
    entries = analysis.build_ledger_entries(
        *_read_orders_and_receipts(spark, orders, receipts)
    )
    return write_table(
        analysis.reconcile_payments_by_key(entries),
        output,
        "reconciliation_by_key",
        route_by="status",
    )


def match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its receipts timestamped from 15 seconds before to 5 seconds after it."""
    return run_match_payments(
        spark, *_get_source_paths(data_dir), create_scratch_dir(spark, "payments")
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs matched within the wait limits, plus unmatched payments and receipts."""
    return run_reconcile_payments(
        spark, *_get_source_paths(data_dir), create_scratch_dir(spark, "payments")
    )


def reconcile_payments_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs matched by transaction id only, plus unmatched payments and receipts."""
    return run_reconcile_payments_by_key(
        spark, *_get_source_paths(data_dir), create_scratch_dir(spark, "payments")
    )


def reconcile_first_come(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the streaming reconciliation's expected output from the stored logs, for auditing."""
    return analysis.reconcile_payments_fifo(
        analysis.build_ledger_entries(*_read_logs(spark, data_dir))
    )


def payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction that fails reconciliation, with the reason."""
    return analysis.find_payment_exceptions(
        analysis.build_ledger_entries(*_read_logs(spark, data_dir))
    )


def pay_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily receipt reliability and latency metrics for each payment channel."""
    return analysis.summarize_pay_channels_daily(*_read_logs(spark, data_dir))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its creation, payment and receipt details."""
    return analysis.build_order_settlement(*_read_logs(spark, data_dir))


def _get_source_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, ORDERS), table_path(data_dir, RECEIPTS)


def _read_orders_and_receipts(
    spark: SparkSession, orders: str, receipts: str
) -> tuple[DataFrame, DataFrame]:
    return read_events(spark, ORDERS, orders), read_events(spark, RECEIPTS, receipts)


def _read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_log(spark, ORDERS, data_dir), read_log(spark, RECEIPTS, data_dir)
