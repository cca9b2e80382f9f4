"""Shopping journey analyses over behavior events, ordered by event time and then by arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, add_duration
from shopsignals.operators.patterns import match_followed_by
from shopsignals.operators.timeline import (
    EVENT_ORDER,
    last_before,
    running_count,
    running_max,
    scan,
)
from shopsignals.plans.behavior import SESSION_GAP, is_buy, is_cart, is_view

CART_TIMEOUT = "1 hour"

USER_ITEM_KEYS = ["user_id", "item_id"]


def visitor_sessions(behavior: DataFrame, gap: Duration = SESSION_GAP) -> DataFrame:
    """Return one row per user session. Inactivity of ``gap`` or more ends a session; there is no maximum length."""
    event_ts = col("event_ts")
    is_session_start = col("previous_ts").isNull() | (
        event_ts >= add_duration("previous_ts", gap)
    )
    sessionized_events = scan(
        behavior.filter(all_not_null("user_id", "event_ts")),
        ["user_id"],
        EVENT_ORDER,
        {"previous_ts": last_before(event_ts)},
        {"start_ts": running_max(when(is_session_start, event_ts))},
    )
    return sessionized_events.groupBy("user_id", "start_ts").agg(
        F.max(event_ts).alias("end_ts"),
        count("*").alias("event_count"),
        count_if(is_view()).alias("views"),
        count_if(is_buy()).alias("buys"),
        count_distinct("item_id").alias("item_count"),
    )


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Count the user-item pairs per category that reach each ordered funnel stage: view, add to cart, purchase.

    Each pair is counted once, under the category of its first view; there is no time limit.
    """
    funnel_events = behavior.filter(
        (is_view() | is_cart() | is_buy()) & all_not_null(*USER_ITEM_KEYS, "event_ts")
    )
    step = col("step")
    cumulative_views = col("views")
    user_item_pairs = (
        scan(
            funnel_events,
            USER_ITEM_KEYS,
            EVENT_ORDER,
            {"step": running_count(), "views": running_count(is_view())},
        )
        .filter(cumulative_views > 0)
        .groupBy(*USER_ITEM_KEYS)
        .agg(
            F.max(when(is_view() & (cumulative_views == 1), col("category_id"))).alias(
                "category_id"
            ),
            F.min(when(is_cart(), step)).alias("first_cart"),
            F.max(when(is_buy(), step)).alias("last_buy"),
        )
    )
    return user_item_pairs.groupBy("category_id").agg(
        count("*").alias("viewed"),
        count("first_cart").alias("carted"),
        count_if(col("last_buy") > col("first_cart")).alias("bought"),
    )


def abandoned_carts(behavior: DataFrame, within: Duration = CART_TIMEOUT) -> DataFrame:
    """Return add-to-cart events where the user did not buy the item before the timeout, with any later purchase."""
    events = behavior.filter(all_not_null(*USER_ITEM_KEYS, "event_ts"))
    cart_outcomes = match_followed_by(
        events, USER_ITEM_KEYS, is_cart(), is_buy(), within
    )
    return cart_outcomes.filter(~col("in_time")).select(
        "seq",
        *USER_ITEM_KEYS,
        col("event_ts").alias("cart_ts"),
        "deadline_ts",
        col("next_ts").alias("late_buy_ts"),
    )
