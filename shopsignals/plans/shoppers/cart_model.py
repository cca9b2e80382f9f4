"""Predict at add-to-cart time whether an item will be purchased within one hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    least,
    lit,
    min_by,
    posexplode,
    unix_micros,
    when,
)

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import timestamp_literal, window_start
from shopsignals.operators import classifier
from shopsignals.operators.patterns import match_followed_by
from shopsignals.operators.timeline import running_count, scan
from shopsignals.plans.behavior import is_buy, is_cart
from shopsignals.plans.shoppers.analysis import CART_TIMEOUT, USER_ITEM_KEYS
from shopsignals.workspace import materialize

_CART_KEYS = [*USER_ITEM_KEYS, "event_ts"]
# Smoothing pseudo-count per entity: the number of prior carts at which its observed conversion rate gets 50% weight.
_SMOOTHING_COUNTS = {"user_id": 3, "item_id": 10, "category_id": 10}
# Sort carts before purchases with the same timestamp, so those purchases affect the label but never leak into features.
_EVENT_SORT_COLUMNS = ["event_ts", "is_buy", "seq"]

FEATURES = [
    f"{entity}_{suffix}" for entity in _SMOOTHING_COUNTS for suffix in ("rate", "doubt")
]


def build_cart_examples(events: DataFrame) -> DataFrame:
    """Build one example per user, item and add-to-cart time, with ``FEATURES``, the ``bought`` label and its ``deadline_ts``.

    Events are deduplicated so that a burst of duplicates cannot dominate the data.
    """
    deduplicated_events = (
        events.filter(is_cart() | is_buy())
        .groupBy(*_CART_KEYS, is_buy().alias("is_buy"))
        .agg(
            F.min("seq").alias("seq"), min_by("category_id", "seq").alias("category_id")
        )
    )
    deduplicated_events = materialize(deduplicated_events, "carts-and-buys")
    outcomes = match_followed_by(
        deduplicated_events,
        USER_ITEM_KEYS,
        ~col("is_buy"),
        col("is_buy"),
        CART_TIMEOUT,
        _EVENT_SORT_COLUMNS,
    )
    examples = outcomes.join(
        _compute_historical_conversion_rates(deduplicated_events), "seq"
    )
    return examples.select(
        *_CART_KEYS, "deadline_ts", col("in_time").alias("bought"), *FEATURES
    )


def score_cart_conversion(
    behavior: DataFrame, model_path: str, retrain: bool = True
) -> DataFrame:
    """Score the latest UTC day's carts, either training and saving a model or loading one from ``model_path``.

    Training uses only carts whose label was final by the start of that day.
    """
    events = behavior.filter(all_not_null(*_CART_KEYS))
    day_start = timestamp_literal(
        events.agg(unix_micros(window_start(F.max("event_ts"), "1 day"))).first()[0]
    )
    examples = materialize(build_cart_examples(events), "cart-examples")
    if retrain:
        model = classifier.train(
            examples.filter(col("deadline_ts") <= day_start),
            FEATURES,
            "bought",
            model_path,
        )
    else:
        model = classifier.load(model_path)
    is_latest_day = col("event_ts") >= day_start
    predictions = classifier.score(examples.filter(is_latest_day), FEATURES, model)
    return (
        events.filter(is_cart() & is_latest_day)
        .join(predictions, _CART_KEYS)
        .select("seq", *USER_ITEM_KEYS, "bought", "score")
    )


def _compute_historical_conversion_rates(events: DataFrame) -> DataFrame:
    """Compute point-in-time conversion rates for each cart's user, item and category in one ordered scan.

    ``rate`` is shrunk towards zero when there are few prior carts and ``doubt`` is the shrinkage weight,
    which lets the model learn its own prior for cold-start entities.
    """
    entities = posexplode(
        array(*(col(name).cast("bigint") for name in _SMOOTHING_COUNTS))
    ).alias("subject", "id")
    running_counts = {
        "buys": running_count(col("is_buy")),
        "carts": running_count(~col("is_buy")),
    }
    entity_history = scan(
        events.select(entities, *_EVENT_SORT_COLUMNS),
        ["subject", "id"],
        _EVENT_SORT_COLUMNS,
        running_counts,
    )
    prior_cart_count = col("carts") - 1
    features = []
    for entity_index, (entity, smoothing_count) in enumerate(_SMOOTHING_COUNTS.items()):
        numerators = {"rate": least("buys", "carts"), "doubt": lit(smoothing_count)}
        for suffix, numerator in numerators.items():
            value = when(
                col("subject") == entity_index,
                numerator / (prior_cart_count + smoothing_count),
            )
            features.append(F.max(value).alias(f"{entity}_{suffix}"))
    return entity_history.filter(~col("is_buy")).groupBy("seq").agg(*features)
