"""Abuse detectors for login events.

A failure is an event whose type is exactly ``fail``; the per-user detectors treat anything else as a success.
The burst, pair and pattern detectors differ by design: the burst detector waits to see whether a login
succeeds, the pair detector alerts in arrival order, and the pattern detector sorts by event time first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    struct,
    when,
)

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, add_duration
from shopsignals.operators.graphs import connected_components
from shopsignals.operators.joins import lookup_join
from shopsignals.operators.patterns import find_adjacent_pairs, detect_bursts
from shopsignals.operators.timeline import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    last_before,
    running_count,
    scan,
)
from shopsignals.operators.windows import (
    SlidingWindow,
    build_event_spans,
    build_distinct_spans,
    sum_spans_by_window,
)
from shopsignals.workspace import materialize

FAILURE_WINDOW = "2 seconds"
MIN_FAILS = 2

SPRAY_WINDOW_SIZE = "10 minutes"
SPRAY_WINDOW_SLIDE = "1 minute"
MIN_ACCOUNTS = 5


def is_failure() -> Column:
    return col("event_type").eqNullSafe("fail")


def select_login_attempts(logins: DataFrame) -> DataFrame:
    """Drop logins with a null user or timestamp and select the columns that the per-user detectors need."""
    return logins.filter(all_not_null("user_id", "event_ts")).select(
        "seq", "user_id", "event_type", "event_ts"
    )


def find_failure_bursts(
    logins: DataFrame, within: Duration = FAILURE_WINDOW
) -> DataFrame:
    """Find all failure bursts, of any size, that are not cancelled by a successful login."""
    return detect_bursts(
        select_login_attempts(logins), ["user_id"], is_failure(), within
    )


def build_burst_alerts(
    bursts_df: DataFrame, within: Duration = FAILURE_WINDOW, min_fails: int = MIN_FAILS
) -> DataFrame:
    return bursts_df.filter(col("cnt") >= min_fails).select(
        "user_id",
        col("first_ts").alias("first_fail_ts"),
        col("last_ts").alias("last_fail_ts"),
        col("cnt").alias("fail_count"),
        format_string(f"%s failed logins within {within}", "cnt").alias("msg"),
    )


def login_fail_bursts(
    logins: DataFrame, within: Duration = FAILURE_WINDOW, min_fails: int = MIN_FAILS
) -> DataFrame:
    """Alert on each burst of at least ``min_fails`` failures up to ``within`` after the first, with no success in that time."""
    return build_burst_alerts(find_failure_bursts(logins, within), within, min_fails)


def login_fail_pairs(logins: DataFrame, within: Duration = FAILURE_WINDOW) -> DataFrame:
    """Alert on each failure that arrives directly after another and has an event time less than ``within`` after it.

    The time difference is signed, so an older failure that arrives second always triggers an alert.
    """
    return _find_consecutive_failures(logins, within, ARRIVAL_ORDER)


def login_fail_pattern(
    logins: DataFrame, within: Duration = FAILURE_WINDOW
) -> DataFrame:
    """Alert on each pair of failures that are consecutive in event time and less than ``within`` apart."""
    return _find_consecutive_failures(logins, within, EVENT_ORDER)


def _find_consecutive_failures(
    logins: DataFrame, within: Duration, order_by: Sequence[str]
) -> DataFrame:
    attempts_df = select_login_attempts(logins).withColumn("failed", is_failure())
    pairs_df = find_adjacent_pairs(
        attempts_df, ["user_id"], within, recall=["seq", "failed"], order=order_by
    )
    return pairs_df.filter(col("failed") & col("previous.failed")).select(
        "user_id",
        col("previous.seq").alias("first_seq"),
        col("seq").alias("last_seq"),
        col("previous.event_ts").alias("first_fail_ts"),
        col("event_ts").alias("last_fail_ts"),
        lit(f"Two failed logins in a row within {within}").alias("msg"),
    )


def detect_login_success_after_failures(
    logins: DataFrame, min_fails: int = 3, within: Duration = "1 minute"
) -> DataFrame:
    """Find ``success`` logins shortly after a streak of failures, which suggests a brute-forced password.

    ``new_ip`` indicates whether this is the user's first successful login from that IP address.
    """
    valid_df = logins.filter(all_not_null("user_id", "event_ts"))
    is_success = col("event_type") == "success"
    is_streak_start = is_failure() & ~col("previous.failed").eqNullSafe(True)
    streaks_df = scan(
        valid_df,
        ["user_id"],
        EVENT_ORDER,
        {
            "number": running_count(),
            "previous": last_before(struct("event_ts", is_failure().alias("failed"))),
        },
        {"run": last_before(when(is_streak_start, struct("number", "event_ts")))},
    ).withColumn("fail_count", col("number") - col("run.number"))
    is_within_window = col("event_ts") < add_duration("previous.event_ts", within)
    suspicious_df = streaks_df.filter(
        is_success
        & col("previous.failed")
        & is_within_window
        & (col("fail_count") >= min_fails)
    )

    sort_key = struct(*EVENT_ORDER)
    first_success_df = (
        valid_df.filter(is_success)
        .groupBy("user_id", "ip")
        .agg(F.min(sort_key).alias("first_use"))
    )
    return lookup_join(suspicious_df, first_success_df, ["user_id", "ip"]).select(
        "seq",
        "user_id",
        "ip",
        col("event_ts").alias("success_ts"),
        "fail_count",
        col("run.event_ts").alias("first_fail_ts"),
        (col("first_use.seq") == col("seq")).alias("new_ip"),
    )


def login_ip_spraying(
    logins: DataFrame,
    size: Duration = SPRAY_WINDOW_SIZE,
    slide: Duration = SPRAY_WINDOW_SLIDE,
    min_accounts: int = MIN_ACCOUNTS,
) -> DataFrame:
    """Find the sliding windows in which an IP address has failed logins on at least ``min_accounts`` distinct accounts."""
    window = SlidingWindow.of(size, slide)
    failures_df = logins.filter(is_failure() & all_not_null("user_id", "ip"))
    account_spans_df = build_distinct_spans(
        failures_df, ["ip"], "user_id", window
    ).withColumnRenamed("cnt", "account_count")
    failure_spans_df = build_event_spans(failures_df, ["ip"], window).withColumnRenamed(
        "cnt", "fail_count"
    )
    spans_df = account_spans_df.unionByName(failure_spans_df, allowMissingColumns=True)
    totals_df = sum_spans_by_window(
        spans_df, ["ip"], window, ["account_count", "fail_count"]
    )
    return totals_df.filter(col("account_count") >= min_accounts)


def detect_login_abuse_rings(logins: DataFrame) -> DataFrame:
    """Assign each user with a failed login to a ring: a connected component of users whose failures share IP addresses.

    Each user gets an edge only to the lowest user ID of each IP address. This yields the same components
    as connecting all pairs, with only one edge per user and IP address.
    """
    failures_df = logins.filter(
        is_failure() & all_not_null("user_id") & (col("ip") != "")
    )
    user_ips_df = materialize(
        failures_df.select("user_id", "ip").distinct(), "failing-addresses"
    )
    min_user_per_ip_df = user_ips_df.groupBy("ip").agg(F.min("user_id").alias("target"))
    edges_df = lookup_join(user_ips_df, min_user_per_ip_df, ["ip"]).select(
        col("user_id").alias("source"), "target"
    )
    edges_df = materialize(edges_df, "ring-links")
    # Each IP address produces exactly one self-loop, on its lowest user ID, so it is counted once.
    ip_count = count_if(col("source") == col("target"))
    users_df = edges_df.groupBy(col("source").alias("node")).agg(ip_count.alias("ips"))
    members_df = users_df.join(connected_components(edges_df), "node", "left")
    members_df = materialize(
        members_df.withColumn("component", coalesce("component", "node")),
        "ring-members",
    )
    rings_df = members_df.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        count("*").alias("ring_users"),
        F.sum("ips").alias("ring_ips"),
    )
    return lookup_join(members_df, rings_df, ["component"]).select(
        col("node").alias("user_id"), *rings_df.columns[1:]
    )
