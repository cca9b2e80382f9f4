"""Streaming ad click counts and daily click cap enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    from_utc_timestamp,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import (
    Duration,
    subtract_duration,
    to_utc_date,
    window_end,
)
from shopsignals.operators.timeline import running_count, running_max, scan
from shopsignals.operators.windows import SlidingWindow
from shopsignals.plans.ads import analysis
from shopsignals.plans.ads.analysis import (
    CLICK_CAP_KEYS,
    DAY_TIMEZONE,
    DAILY_CLICK_LIMIT,
    WINDOW_SIZE,
    WINDOW_SLIDE,
)
from shopsignals.sources.feeds import AD_CLICKS
from shopsignals.streaming.clock import (
    IN_ORDER_DELAY,
    to_watermark_time,
    from_watermark_time,
    require_arrival_order,
    apply_watermark,
)
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.replay import replay_logs
from shopsignals.streaming.sliding import start_sliding_counts
from shopsignals.workspace import cached

COUNTS_SCHEMA = "window_end timestamp, province string, cnt bigint"
WARNINGS_SCHEMA = "user_id bigint, ad_id bigint, click_day date, seq bigint, click_ts timestamp, msg string"


def start_ad_clicks_by_province(
    clicks: DataFrame,
    output: StreamOutput,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    delay: Duration = IN_ORDER_DELAY,
) -> list[StreamingQuery]:
    """Append click counts per province to ``ad_clicks_by_province`` as each sliding window closes."""
    window = SlidingWindow.of(size, slide)
    return start_sliding_counts(
        clicks, output, "ad_clicks_by_province", ["province"], window, delay
    )


def start_ad_click_blacklist(
    clicks: DataFrame,
    output: StreamOutput,
    limit: int = DAILY_CLICK_LIMIT,
    day_zone: str = DAY_TIMEZONE,
    delay: Duration = IN_ORDER_DELAY,
) -> list[StreamingQuery]:
    """Check every click against the daily cap as it arrives.

    Appends to ``passed_clicks``, ``click_warnings`` and ``ad_clicks_by_province``, the last of which
    also counts dropped clicks. The state is one counter per user, ad and open day. A click for a day
    whose state has been evicted cannot be numbered and is written to ``late_clicks``.
    """
    require_arrival_order(clicks)
    watermarked_df = apply_watermark(
        clicks.withColumn("local_ts", from_utc_timestamp("event_ts", day_zone)),
        delay,
        "local_ts",
    )
    daily_totals_df = (
        watermarked_df.filter(all_not_null("user_id", "ad_id"))
        .select("user_id", "ad_id", to_watermark_time(window_end("local_ts", "1 day")))
        .groupBy("user_id", "ad_id", "due")
        .agg(count("*").alias("total"))
        .select(
            "user_id",
            "ad_id",
            to_utc_date(subtract_duration(from_watermark_time(), "1 day")).alias(
                "click_day"
            ),
            "total",
        )
    )
    dated_clicks_df = watermarked_df.select(
        *clicks.columns, to_utc_date("local_ts").alias("click_day")
    )

    def route_clicks(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            _apply_click_cap(batch_df, limit).select(*clicks.columns, "status")
        ) as capped_df:
            output.append(analysis.passed_clicks(capped_df), "passed_clicks", batch_id)
            output.append(
                analysis.build_cap_warnings(capped_df, limit, day_zone),
                "click_warnings",
                batch_id,
            )
            output.append(
                capped_df.filter(col("status").isNull()).drop("status"),
                "late_clicks",
                batch_id,
            )

    clicks_and_totals_df = dated_clicks_df.unionByName(
        daily_totals_df, allowMissingColumns=True
    )
    cap_queries = output.for_each_batch(
        clicks_and_totals_df, "click_cap", route_clicks, mode="update"
    )
    return cap_queries + start_ad_clicks_by_province(clicks, output, delay=delay)


def _apply_click_cap(batch_df: DataFrame, limit: int) -> DataFrame:
    """Add each click's cap ``status``, numbering the clicks backwards from their end-of-batch daily total."""
    sort_columns = {
        "is_click": col("total").isNull(),
        "recency": bitwise_not(coalesce("seq", lit(0))),
    }
    running_aggs = {
        "total": running_max(col("total")),
        "from_newest": running_count(col("is_click")),
    }
    counted_df = scan(
        batch_df.withColumns(sort_columns),
        CLICK_CAP_KEYS,
        list(sort_columns),
        running_aggs,
    )
    click_number = col("total") - col("from_newest") + 1
    return counted_df.filter("is_click").withColumn(
        "status", analysis.cap_status(click_number, limit)
    )


def stream_ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the click log and return clicks per province over one-hour windows sliding every five seconds."""
    output = replay_logs(spark, data_dir, start_ad_clicks_by_province, AD_CLICKS)
    return output.read(spark, "ad_clicks_by_province", COUNTS_SCHEMA)


def stream_ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the click log and return a warning for the 101st click per user, ad and day, in arrival order."""
    output = replay_logs(spark, data_dir, start_ad_click_blacklist, AD_CLICKS)
    return output.read(spark, "click_warnings", WARNINGS_SCHEMA)
