"""Streaming detection of repeated login failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, add_duration
from shopsignals.operators.windows import SlidingWindow
from shopsignals.plans.logins import analysis
from shopsignals.plans.logins.analysis import (
    MIN_FAILS,
    FAILURE_WINDOW,
    select_login_attempts,
    is_failure,
)
from shopsignals.sources.feeds import LOGINS
from shopsignals.streaming.clock import (
    from_watermark_time,
    explode_windows,
    require_arrival_order,
    apply_watermark,
)
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.patterns import (
    extract_burst_events,
    track_bursts,
    track_previous_matches,
    release_with_lookback,
)
from shopsignals.streaming.replay import replay_logs
from shopsignals.streaming.state import MicroBatch, publish_in_event_time, with_event_ts

WATERMARK_DELAY = "3 seconds"

BURSTS_SCHEMA = "user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, fail_count bigint, msg string"
SPRAYING_SCHEMA = (
    "window_end timestamp, ip string, account_count bigint, fail_count bigint"
)
PAIRS_SCHEMA = "user_id bigint, first_seq bigint, last_seq bigint, first_fail_ts timestamp, last_fail_ts timestamp, msg string"


def start_login_fail_bursts(
    logins: DataFrame,
    output: StreamOutput,
    within: Duration = FAILURE_WINDOW,
    min_fails: int = MIN_FAILS,
    delay: Duration = WATERMARK_DELAY,
) -> list[StreamingQuery]:
    """Append an alert to ``login_fail_bursts`` once the watermark passes the end of the burst's window."""
    require_arrival_order(logins)
    attempts_df = select_login_attempts(apply_watermark(logins, delay))
    shards = output.shards(logins.sparkSession, "login_fail_bursts")

    def write_alerts(micro_batch: MicroBatch, released_df: DataFrame) -> None:
        bursts_df = analysis.find_failure_bursts(
            extract_burst_events(released_df, "user_id"), within
        )
        closed_bursts_df = bursts_df.filter(
            add_duration("first_ts", within) < micro_batch.watermark
        )
        output.append(
            analysis.build_burst_alerts(closed_bursts_df, within, min_fails),
            "login_fail_bursts",
            micro_batch.batch_id,
        )

    stateful_df = track_bursts(attempts_df, "user_id", is_failure(), within, shards)
    return publish_in_event_time(
        attempts_df, output, "login_fail_bursts", write_alerts, stateful_df
    )


def start_login_fail_pattern(
    logins: DataFrame,
    output: StreamOutput,
    within: Duration = FAILURE_WINDOW,
    delay: Duration = WATERMARK_DELAY,
) -> list[StreamingQuery]:
    """Append an alert to ``login_fail_pattern`` once no out-of-order success can fall between its two failures."""
    require_arrival_order(logins)
    attempts_df = select_login_attempts(apply_watermark(logins, delay))
    shards = output.shards(logins.sparkSession, "login_fail_pattern")

    def write_alerts(micro_batch: MicroBatch, released_df: DataFrame) -> None:
        already_processed_df = released_df.filter("seen").select(
            col("seq").alias("last_seq")
        )
        pairs_df = analysis.login_fail_pattern(with_event_ts(released_df), within)
        alerts_df = pairs_df.join(already_processed_df, "last_seq", "left_anti").select(
            pairs_df.columns
        )
        output.append(alerts_df, "login_fail_pattern", micro_batch.batch_id)

    return publish_in_event_time(
        attempts_df,
        output,
        "login_fail_pattern",
        write_alerts,
        release_with_lookback(attempts_df, within, shards),
    )


def start_login_fail_pairs(
    logins: DataFrame, output: StreamOutput, within: Duration = FAILURE_WINDOW
) -> list[StreamingQuery]:
    """Append an alert to ``login_fail_pairs`` in the same batch as its second failure.

    No event is dropped as late, so a user's last failure stays in state until their next attempt.
    """
    require_arrival_order(logins)
    attempts_df = select_login_attempts(logins)
    shards = output.shards(logins.sparkSession, "login_fail_pairs", per_partition=16)

    def write_alerts(batch_id: int, batch_df: DataFrame, state_df: DataFrame) -> None:
        previous_failures_df = select_login_attempts(
            with_event_ts(state_df).withColumn("event_type", lit("fail"))
        )
        output.append(
            analysis.login_fail_pairs(
                previous_failures_df.unionByName(batch_df), within
            ),
            "login_fail_pairs",
            batch_id,
        )

    last_failures_df = track_previous_matches(
        attempts_df, "user_id", is_failure(), shards
    )
    return output.for_each_batch_of(
        [attempts_df, last_failures_df], "login_fail_pairs", write_alerts
    )


def start_login_ip_spraying(
    logins: DataFrame,
    output: StreamOutput,
    size: Duration = analysis.SPRAY_WINDOW_SIZE,
    slide: Duration = analysis.SPRAY_WINDOW_SLIDE,
    min_accounts: int = analysis.MIN_ACCOUNTS,
    delay: Duration = WATERMARK_DELAY,
) -> list[StreamingQuery]:
    """Append IPs with failed logins on at least ``min_accounts`` accounts to ``login_ip_spraying`` as windows close.

    The state is one row per open window, IP and account, so a hot IP is partitioned by account to limit skew.
    """
    failures_df = apply_watermark(logins, delay).filter(
        is_failure() & all_not_null("user_id", "ip")
    )
    ip_counts_df = (
        explode_windows(failures_df, SlidingWindow.of(size, slide))
        .groupBy("due", "ip", "user_id")
        .count()
        .groupBy("due", "ip")
        .agg(count("*").alias("account_count"), F.sum("count").alias("fail_count"))
        .select(
            from_watermark_time().alias("window_end"),
            "ip",
            "account_count",
            "fail_count",
        )
    )
    return output.publish(
        ip_counts_df.filter(col("account_count") >= min_accounts), "login_ip_spraying"
    )


def stream_login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login log and return bursts of failed logins that were not cancelled by a success."""
    return replay_logs(spark, data_dir, start_login_fail_bursts, LOGINS).read(
        spark, "login_fail_bursts", BURSTS_SCHEMA
    )


def stream_login_fail_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login log and return consecutive failed logins in event-time order."""
    output = replay_logs(spark, data_dir, start_login_fail_pattern, LOGINS)
    return output.read(spark, "login_fail_pattern", PAIRS_SCHEMA)


def stream_login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login log and return consecutive failed logins in arrival order."""
    output = replay_logs(
        spark, data_dir, start_login_fail_pairs, LOGINS, fit_delay=False
    )
    return output.read(spark, "login_fail_pairs", PAIRS_SCHEMA)


def stream_login_ip_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login log and return IPs with failed logins on five or more accounts within ten minutes."""
    output = replay_logs(spark, data_dir, start_login_ip_spraying, LOGINS)
    return output.read(spark, "login_ip_spraying", SPRAYING_SCHEMA)
