"""Score users for click fraud with a model trained on manual labels, to catch bots that stay under the daily cap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_utc_timestamp,
    log,
    struct,
    when,
)

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import seconds_between, utc_hour_of_day
from shopsignals.operators import classifier
from shopsignals.operators.timeline import EVENT_ORDER, last_before, scan
from shopsignals.plans.ads.analysis import DAY_TIMEZONE
from shopsignals.workspace import materialize

FEATURES = [
    "volume",
    "rapid_share",
    "steady_share",
    "same_ad_share",
    "moved_share",
    "night_share",
]

# Labelled users whose ID is a multiple of this are held out for model evaluation.
HOLDOUT_MODULUS = 5

_RAPID_CLICK_GAP_SECONDS = 10
_STEADY_CLICK_GAP_SECONDS = 300
_NIGHT_END_HOUR = 6


def build_user_click_features(
    clicks: DataFrame, day_zone: str = DAY_TIMEZONE
) -> DataFrame:
    """Compute ``click_count`` and ``FEATURES`` per user: volume, rate, repetition, province changes and time of day."""
    previous_click = last_before(struct("event_ts", "ad_id", "province"))
    with_previous = scan(
        clicks.filter(all_not_null("user_id", "event_ts")),
        ["user_id"],
        EVENT_ORDER,
        {"previous": previous_click},
    )
    gap_seconds = seconds_between("previous.event_ts", "event_ts")

    def share_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return with_previous.groupBy("user_id").agg(
        count("*").alias("click_count"),
        log(count("*")).alias("volume"),
        share_where(gap_seconds < _RAPID_CLICK_GAP_SECONDS).alias("rapid_share"),
        share_where(
            gap_seconds.between(_RAPID_CLICK_GAP_SECONDS, _STEADY_CLICK_GAP_SECONDS)
        ).alias("steady_share"),
        share_where(col("ad_id") == col("previous.ad_id")).alias("same_ad_share"),
        share_where(col("province") != col("previous.province")).alias("moved_share"),
        share_where(
            utc_hour_of_day(from_utc_timestamp("event_ts", day_zone)) < _NIGHT_END_HOUR
        ).alias("night_share"),
    )


def score_click_fraud(
    clicks: DataFrame, labels: DataFrame, model_path: str, retrain: bool = True
) -> DataFrame:
    """Score every user with clicks, using a model trained and saved to ``model_path`` or loaded from it.

    ``data_split`` indicates whether a user's label is used for training (``train``), held out (``test``) or
    missing (``unlabelled``).
    """
    data_split = (
        when(col("is_fraud").isNull(), "unlabelled")
        .when(col("user_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    user_features = (
        build_user_click_features(clicks)
        .join(labels, "user_id", "left")
        .withColumn("data_split", data_split)
    )
    user_features = materialize(user_features, "clicker-features")
    if retrain:
        model = classifier.train(
            user_features.filter(col("data_split") == "train"),
            FEATURES,
            "is_fraud",
            model_path,
        )
    else:
        model = classifier.load(model_path)
    return classifier.score(user_features, FEATURES, model).select(
        "user_id", "click_count", "is_fraud", "data_split", "score"
    )
