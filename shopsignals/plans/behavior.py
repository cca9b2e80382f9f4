"""Shopper behavior filters shared by several analyses. Behavior values are matched exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shopsignals.functions.filters import all_not_null

# An inactivity gap of this length or more ends a session.
SESSION_GAP = "30 minutes"


def is_view() -> Column:
    return col("behavior") == "pv"


def is_cart() -> Column:
    return col("behavior") == "cart"


def is_buy() -> Column:
    return col("behavior") == "buy"


def filter_page_views(behavior: DataFrame, *required_cols: str) -> DataFrame:
    """Return page views where ``event_ts`` and all ``required_cols`` are non-null."""
    return behavior.filter(is_view() & all_not_null("event_ts", *required_cols))
