"""Exact page view and visitor counts from behavior events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    struct,
    when,
)

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, to_utc_date, window_end, window_start
from shopsignals.operators.windows import SlidingWindow, sliding_distinct_counts
from shopsignals.plans.behavior import is_buy, is_view, filter_page_views
from shopsignals.workspace import materialize

WINDOW_SIZE = "1 hour"


def page_views(behavior: DataFrame, size: Duration = WINDOW_SIZE) -> DataFrame:
    """Count page views per tumbling window. Map-side partial aggregation means skewed windows need no salting."""
    return (
        filter_page_views(behavior)
        .groupBy(window_end("event_ts", size))
        .agg(count("*").alias("cnt"))
    )


def unique_visitors(behavior: DataFrame, size: Duration = WINDOW_SIZE) -> DataFrame:
    """Count distinct users with a page view per tumbling window. The work is distributed by user, not by window."""
    views_by_window = filter_page_views(behavior, "user_id").groupBy(
        window_end("event_ts", size)
    )
    return views_by_window.agg(count_distinct("user_id").alias("cnt"))


def rolling_unique_visitors(
    behavior: DataFrame, size: Duration = "1 day", slide: Duration = "5 minutes"
) -> DataFrame:
    """Count distinct users with a page view per sliding window."""
    return sliding_distinct_counts(
        filter_page_views(behavior), [], "user_id", SlidingWindow.of(size, slide)
    )


def count_page_views_with_late_drops(
    behavior: DataFrame, size: Duration = WINDOW_SIZE
) -> DataFrame:
    """Count the views per window that a streaming job assuming ascending timestamps would accept and drop.

    A window closes when the first event of any type arrives from a later window. This needs only one
    sequence number per window, so the events themselves are never sorted.
    """
    windowed_events = behavior.filter(all_not_null("event_ts")).withColumn(
        "window_end", window_end("event_ts", size)
    )
    later_windows = Window.orderBy(desc("window_end")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closing_seqs = (
        windowed_events.groupBy("window_end")
        .agg(F.min("seq").alias("first_seq"))
        .select(
            "window_end", F.min("first_seq").over(later_windows).alias("closing_seq")
        )
    )
    dropped_count = count_if(col("seq") > col("closing_seq"))
    return (
        filter_page_views(windowed_events)
        .join(materialize(closing_seqs, "window-closings"), "window_end")
        .groupBy("window_end")
        .agg((count("*") - dropped_count).alias("cnt"), dropped_count.alias("dropped"))
    )


def summarize_traffic(behavior: DataFrame) -> DataFrame:
    """Roll up views, visitors, purchases and buyers per UTC hour, per UTC day and overall in a single scan."""
    hourly_user_counts = (
        behavior.filter((is_view() | is_buy()) & all_not_null("event_ts"))
        .groupBy(window_start("event_ts", "1 hour").alias("hour"), "user_id")
        .agg(count_if(is_view()).alias("views"), count_if(is_buy()).alias("buys"))
    )
    period_starts = {
        "hour": col("hour"),
        "day": window_start("hour", "1 day"),
        "all": lit(None).cast("timestamp"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    period_user_counts = (
        hourly_user_counts.select(inline(array(*periods)), "user_id", "views", "buys")
        .groupBy("grain", "period_start", "user_id")
        .agg(F.sum("views").alias("views"), F.sum("buys").alias("buys"))
    )
    return period_user_counts.groupBy("grain", "period_start").agg(
        F.sum("views").alias("views"),
        count(when(col("views") > 0, col("user_id"))).alias("visitors"),
        F.sum("buys").alias("buys"),
        count(when(col("buys") > 0, col("user_id"))).alias("buyers"),
    )


def compute_visitor_retention(behavior: DataFrame) -> DataFrame:
    """Compute day-N retention for visitor cohorts defined by the UTC day of their first page view.

    Both window functions run after aggregation, so each window partition has at most one row per day.
    """
    daily_visits = (
        filter_page_views(behavior, "user_id")
        .select("user_id", to_utc_date("event_ts").alias("day"))
        .distinct()
    )
    cohorts = (
        daily_visits.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
    )
    return cohorts.withColumn("retention", col("visitors") / col("cohort_size"))
