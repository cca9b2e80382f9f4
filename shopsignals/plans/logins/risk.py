"""Risk profiles for the fraud team: one row per flagged user, combining logins, ad clicks and shopping activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from shopsignals.functions.filters import all_not_null
from shopsignals.plans.ads.analysis import DAILY_CLICK_LIMIT, count_daily_clicks
from shopsignals.plans.behavior import is_buy, is_view
from shopsignals.plans.logins.analysis import login_fail_pattern


def build_user_risk_profile(
    logins_df: DataFrame, clicks_df: DataFrame, behavior_df: DataFrame
) -> DataFrame:
    """Count login alerts, click limit breaches, views and purchases for each user with an alert or a breach."""
    alerts_df = login_fail_pattern(logins_df).select(
        "user_id", lit("login_alerts").alias("kind")
    )
    breaches_df = (
        count_daily_clicks(clicks_df)
        .filter(col("clicks") > DAILY_CLICK_LIMIT)
        .select("user_id", lit("cap_breaches"))
    )
    shopping_df = behavior_df.filter((is_view() | is_buy()) & all_not_null("event_ts"))
    activity_df = shopping_df.select(
        "user_id", when(is_view(), "views").otherwise("buys")
    )
    metrics = ("login_alerts", "cap_breaches", "views", "buys")
    return (
        alerts_df.union(breaches_df)
        .union(activity_df)
        .filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(*(count_if(col("kind") == metric).alias(metric) for metric in metrics))
        .filter((col("login_alerts") > 0) | (col("cap_breaches") > 0))
    )
