"""Ad click statistics and the daily click cap.

A user's clicks on one ad are numbered per calendar day, by event time and then by arrival order. Clicks
up to the limit are ``passed``; the next is ``warned``, and the rest are ``blocked``. Clicks with a null
user or ad ID cannot be attributed and always pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, to_local_date, add_duration
from shopsignals.operators.joins import asof_join, asof_timeline
from shopsignals.operators.timeline import EVENT_ORDER, running_count, scan
from shopsignals.operators.windows import SlidingWindow, sliding_counts
from shopsignals.plans.behavior import is_buy

WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "5 seconds"
DAILY_CLICK_LIMIT = 100
DAY_TIMEZONE = "+08:00"

CLICK_CAP_KEYS = ["user_id", "ad_id", "click_day"]


def ad_clicks_by_province(
    clicks: DataFrame, size: Duration = WINDOW_SIZE, slide: Duration = WINDOW_SLIDE
) -> DataFrame:
    """Count clicks per sliding window and raw province value; null and empty string are separate groups."""
    return sliding_counts(clicks, ["province"], SlidingWindow.of(size, slide))


def cap_status(click_number: Column, limit: int) -> Column:
    """Return a click's cap status, given its 1-based ``click_number`` for that user, ad and day."""
    if limit < 0:
        raise ValueError(f"the daily limit cannot be negative, got {limit}")
    is_allowed = ~all_not_null("user_id", "ad_id") | (click_number <= limit)
    return (
        when(is_allowed, "passed")
        .when(click_number == limit + 1, "warned")
        .when(click_number > limit, "blocked")
    )


def cap_clicks(
    clicks: DataFrame, limit: int = DAILY_CLICK_LIMIT, day_zone: str = DAY_TIMEZONE
) -> DataFrame:
    """Add the daily cap ``status`` to each click, dropping clicks with a null timestamp."""
    dated_clicks = clicks.filter(all_not_null("event_ts")).withColumn(
        "click_day", to_local_date("event_ts", day_zone)
    )
    numbered_clicks = scan(
        dated_clicks, CLICK_CAP_KEYS, EVENT_ORDER, {"number": running_count()}
    )
    return numbered_clicks.select(
        *clicks.columns, cap_status(col("number"), limit).alias("status")
    )


def passed_clicks(capped_clicks: DataFrame) -> DataFrame:
    return capped_clicks.filter(col("status") == "passed").drop("status")


def build_cap_warnings(
    capped_clicks: DataFrame,
    limit: int = DAILY_CLICK_LIMIT,
    day_zone: str = DAY_TIMEZONE,
) -> DataFrame:
    """Build one warning per user, ad and day from the first click that exceeds the limit."""
    return capped_clicks.filter(col("status") == "warned").select(
        "user_id",
        "ad_id",
        to_local_date("event_ts", day_zone).alias("click_day"),
        "seq",
        col("event_ts").alias("click_ts"),
        lit(f"More than {limit} clicks on this ad in one day").alias("msg"),
    )


def count_daily_clicks(clicks: DataFrame, day_zone: str = DAY_TIMEZONE) -> DataFrame:
    """Count ``clicks`` per user (including null), ad and day."""
    return (
        clicks.filter(all_not_null("ad_id", "event_ts"))
        .groupBy(
            "user_id", "ad_id", to_local_date("event_ts", day_zone).alias("click_day")
        )
        .agg(count("*").alias("clicks"))
    )


def ad_fraud_summary(
    clicks: DataFrame, limit: int = DAILY_CLICK_LIMIT, day_zone: str = DAY_TIMEZONE
) -> DataFrame:
    """Summarize billable and dropped clicks per ad and day. Only counts are needed, which avoids a sort."""
    excess_clicks = when(
        all_not_null("user_id") & (col("clicks") > limit), col("clicks") - limit
    )
    total_clicks = F.sum("clicks")
    dropped_clicks = coalesce(F.sum(excess_clicks), lit(0))
    return (
        count_daily_clicks(clicks, day_zone)
        .groupBy("ad_id", "click_day")
        .agg(
            total_clicks.alias("click_count"),
            count("user_id").alias("clickers"),
            count(excess_clicks).alias("offenders"),
            (total_clicks - dropped_clicks).alias("passed"),
            dropped_clicks.alias("dropped"),
            (dropped_clicks / total_clicks).alias("dropped_share"),
        )
    )


def ad_click_attribution(
    behavior: DataFrame,
    clicks: DataFrame,
    within: Duration = "1 day",
    limit: int = DAILY_CLICK_LIMIT,
    day_zone: str = DAY_TIMEZONE,
) -> DataFrame:
    """Attribute each purchase to the buyer's last passed click on any ad, if it is less than ``within`` earlier."""
    purchases = behavior.filter(is_buy() & all_not_null("user_id", "event_ts")).select(
        "seq", "user_id", "item_id", "event_ts"
    )
    clicks = clicks.filter(all_not_null("user_id", "ad_id", "event_ts")).select(
        "seq", "user_id", "ad_id", "event_ts"
    )
    billable_clicks = passed_clicks(cap_clicks(clicks, limit, day_zone))
    matched = asof_join(
        purchases,
        billable_clicks,
        ["user_id"],
        timeline=asof_timeline(purchases, clicks, ["user_id"]),
    )
    attributed_click = when(
        col("event_ts") < add_duration("match.event_ts", within), col("match")
    )
    return matched.select(
        col("seq").alias("buy_seq"),
        "user_id",
        "item_id",
        col("event_ts").alias("buy_ts"),
        attributed_click["seq"].alias("click_seq"),
        attributed_click["ad_id"].alias("ad_id"),
        attributed_click["event_ts"].alias("click_ts"),
    )
