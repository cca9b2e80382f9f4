"""Entry points for the login analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.functions.times import Duration
from shopsignals.plans.logins import analysis, risk
from shopsignals.plans.logins.analysis import MIN_FAILS, FAILURE_WINDOW
from shopsignals.sinks.tables import write_table
from shopsignals.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS
from shopsignals.sources.readers import read_events, read_log, table_path
from shopsignals.workspace import create_scratch_dir


def run_login_fail_bursts(
    spark: SparkSession,
    source: str,
    output: str,
    within: Duration = FAILURE_WINDOW,
    min_fails: int = MIN_FAILS,
) -> DataFrame:
    """Write an alert to ``login_fail_bursts`` for each failure burst not cancelled by a successful login."""
    alerts_df = analysis.login_fail_bursts(
        read_events(spark, LOGINS, source), within, min_fails
    )
    return write_table(alerts_df, output, "login_fail_bursts")


def run_login_fail_pairs(
    spark: SparkSession, source: str, output: str, within: Duration = FAILURE_WINDOW
) -> DataFrame:
    """Write an alert to ``login_fail_pairs`` for each pair of rapid consecutive failures in arrival order.

    For text files, arrival order is by file path and then by line.
    """
    alerts_df = analysis.login_fail_pairs(read_events(spark, LOGINS, source), within)
    return write_table(alerts_df, output, "login_fail_pairs")


def run_login_fail_pattern(
    spark: SparkSession, source: str, output: str, within: Duration = FAILURE_WINDOW
) -> DataFrame:
    """Write an alert to ``login_fail_pattern`` for each pair of rapid consecutive failures in event-time order."""
    alerts_df = analysis.login_fail_pattern(read_events(spark, LOGINS, source), within)
    return write_table(alerts_df, output, "login_fail_pattern")


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of two or more failed logins within two seconds, with no success in that time."""
    return run_login_fail_bursts(
        spark, table_path(data_dir, LOGINS), create_scratch_dir(spark, "logins")
    )


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pairs of consecutive failed logins in arrival order."""
    return run_login_fail_pairs(
        spark, table_path(data_dir, LOGINS), create_scratch_dir(spark, "logins")
    )


def login_fail_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pairs of consecutive failed logins in event-time order."""
    return run_login_fail_pattern(
        spark, table_path(data_dir, LOGINS), create_scratch_dir(spark, "logins")
    )


def login_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successful logins that follow three or more consecutive failures."""
    return analysis.detect_login_success_after_failures(
        read_log(spark, LOGINS, data_dir)
    )


def login_ip_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses with failed logins on five or more accounts within ten minutes."""
    return analysis.login_ip_spraying(read_log(spark, LOGINS, data_dir))


def login_abuse_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings by the IP addresses that their failed logins share."""
    return analysis.detect_login_abuse_rings(read_log(spark, LOGINS, data_dir))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize login alerts, click limit breaches and shopping activity for each flagged user."""
    return risk.build_user_risk_profile(
        *(read_log(spark, feed, data_dir) for feed in (LOGINS, AD_CLICKS, BEHAVIOR))
    )
