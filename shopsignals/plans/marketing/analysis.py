"""Channel statistics from marketing events. Strings are compared exactly, and null channels form their own group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, subtract_duration, to_utc_date
from shopsignals.operators.windows import SlidingWindow, sliding_counts

WINDOW_SIZE = "1 day"
WINDOW_SLIDE = "5 seconds"

CHANNEL_BEHAVIOR_KEYS = ["channel", "behavior"]


def is_engagement() -> Column:
    """Match any non-null behavior other than an uninstall."""
    return col("behavior") != "UNINSTALL"


def with_window_start(counts: DataFrame, size: Duration) -> DataFrame:
    return counts.select(
        subtract_duration("window_end", size).alias("window_start"), "*"
    )


def channel_counts(
    marketing: DataFrame, size: Duration = WINDOW_SIZE, slide: Duration = WINDOW_SLIDE
) -> DataFrame:
    """Count events per sliding window, channel and behavior, excluding uninstalls."""
    counts_df = sliding_counts(
        marketing.filter(is_engagement()),
        CHANNEL_BEHAVIOR_KEYS,
        SlidingWindow.of(size, slide),
    )
    return with_window_start(counts_df, size)


def compute_channel_conversion(marketing: DataFrame) -> DataFrame:
    """Count distinct users per UTC day and channel, and how many of them clicked, purchased or uninstalled."""
    behavior_by_metric = {
        "clickers": "CLICK",
        "purchasers": "PURCHASE",
        "uninstallers": "UNINSTALL",
    }
    user_flags_df = (
        marketing.filter(all_not_null("user_id", "event_ts"))
        .groupBy(to_utc_date("event_ts").alias("event_day"), "channel", "user_id")
        .agg(
            *(
                bool_or(col("behavior") == behavior).alias(metric)
                for metric, behavior in behavior_by_metric.items()
            )
        )
    )
    return (
        user_flags_df.groupBy("event_day", "channel")
        .agg(
            count("*").alias("user_count"),
            *(count_if(metric).alias(metric) for metric in behavior_by_metric),
        )
        .withColumn("purchase_rate", col("purchasers") / col("user_count"))
        .withColumn("uninstall_rate", col("uninstallers") / col("user_count"))
    )
