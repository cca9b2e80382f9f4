"""Day-ahead forecast of hourly page views per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_date,
)

from shopsignals.functions.times import to_utc_date, utc_hour_of_day
from shopsignals.plans.behavior import filter_page_views
from shopsignals.workspace import materialize

# Prior weight of the global hour-of-day seasonality, expressed as a number of the category's own views.
GLOBAL_SEASONALITY_WEIGHT = 5_000
# Cap an hour's peak count at this multiple of its mean on other days, plus an allowance for random noise.
SPIKE_FACTOR = 2
SPIKE_ALLOWANCE = 30


def forecast_category_traffic(behavior: DataFrame) -> DataFrame:
    """Forecast the latest UTC day from the preceding days and return the forecast alongside the actuals.

    Each category's baseline daily views are distributed across hours using a blend of its own seasonality
    and the global seasonality. Low-traffic categories therefore follow the global profile rather than their own noise.
    """
    day = col("day")
    hour = col("hour")
    baseline_views = col("usual")
    hourly_views = (
        filter_page_views(behavior, "category_id")
        .withColumns(
            {
                "day": unix_date(to_utc_date("event_ts")),
                "hour": utc_hour_of_day("event_ts"),
            }
        )
        .groupBy("category_id", day, hour)
        .agg(count("*").alias("actual"))
    )
    hourly_views = materialize(hourly_views, "category-hours")
    latest_epoch_day, num_history_days = hourly_views.agg(
        F.max(day), greatest(count_distinct(day) - 1, lit(1))
    ).first()
    forecast_day = lit(latest_epoch_day).cast("bigint")

    history = (
        hourly_views.filter(day < forecast_day)
        .groupBy("category_id", hour)
        .agg(_sum_views_without_spikes(num_history_days).alias("usual"))
    )
    category_levels = history.groupBy("category_id").agg(
        F.sum(baseline_views).alias("level")
    )
    global_hourly_views = history.groupBy(hour).agg(
        F.sum(baseline_views).alias("usual")
    )
    global_seasonality = global_hourly_views.select(
        hour,
        (baseline_views / history.agg(F.sum(baseline_views)).scalar()).alias(
            "shop_share"
        ),
    )
    category_hour_grid = (
        category_levels.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(global_seasonality, "hour", "left")
        .join(history, ["category_id", "hour"], "left")
        .join(hourly_views.filter(day == forecast_day), ["category_id", "hour"], "left")
        .fillna(0, ["usual", "actual", "shop_share"])
    )
    smoothed_share = (
        baseline_views + GLOBAL_SEASONALITY_WEIGHT * col("shop_share")
    ) / (col("level") + GLOBAL_SEASONALITY_WEIGHT)
    return category_hour_grid.select(
        "category_id",
        timestamp_seconds((forecast_day * 24 + hour + 1) * 3_600).alias("window_end"),
        "actual",
        (col("level") / num_history_days * smoothed_share).alias("forecast"),
    )


def _sum_views_without_spikes(num_days: int) -> Column:
    """Sum an hour's views across days, capping the peak day to limit one-off spikes such as a sale or traffic flood."""
    total, peak = F.sum("actual"), F.max("actual")
    if num_days == 1:
        return total
    return (
        total
        - peak
        + least(peak, SPIKE_FACTOR * (total - peak) / (num_days - 1) + SPIKE_ALLOWANCE)
    )
