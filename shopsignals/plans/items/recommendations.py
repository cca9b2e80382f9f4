"""Recommend unseen items based on each user's category affinity.

The model assumes that a user picks a category in proportion to the items they have viewed in it, or
occasionally the whole catalog, and then picks an item by popularity. Items therefore have a fixed rank
in each *candidate pool* (a category, or the whole catalog), and for a user who has seen ``h`` items of a
pool, its ``n`` best unseen items are within the top ``h + n``. Scoring only those gives the model's exact
top ``n`` at a cost linear in the view history, with no user-item or item-item cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from shopsignals.functions.times import to_utc_date, window_end
from shopsignals.operators.joins import lookup_join
from shopsignals.operators.ranking import top_n
from shopsignals.operators.timeline import running_count, scan
from shopsignals.plans.behavior import filter_page_views
from shopsignals.workspace import materialize

NUM_RECOMMENDATIONS = 10
# Weight of the global popularity prior, equivalent to this many items in a user's view history.
POPULARITY_WEIGHT = 3.0

_GLOBAL_POOL = "all"
# Exceeds any real score, so that a single aggregation both deduplicates candidates and flags seen items.
_SEEN_SENTINEL = float("inf")
_MAX_RANKS_PER_ARRAY = 1_024


def get_training_views(behavior_df: DataFrame) -> DataFrame:
    """Return the views before the latest UTC day, which is held out for evaluation."""
    views_df = filter_page_views(behavior_df, "user_id", "item_id")
    return views_df.filter(
        to_utc_date("event_ts") < views_df.agg(F.max(to_utc_date("event_ts"))).scalar()
    )


def recommend(views_df: DataFrame, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return ``user_id``, ``rank`` and ``item_id`` for each user's top ``n`` unseen items, or all of them if fewer."""
    first_views_df = views_df.groupBy("user_id", "item_id").agg(
        F.min("event_ts").alias("event_ts"), F.min("category_id").alias("category_id")
    )
    seen_df = materialize(first_views_df, "seen-items")
    items_df = materialize(_score_item_popularity(seen_df), "item-appeal")
    affinity_df = (
        seen_df.join(items_df, "item_id")
        .select("user_id", _explode_candidate_pools())
        .groupBy("user_id", "shelf")
        .count()
    )
    score = col("count") * col("by_taste") + POPULARITY_WEIGHT * col("by_crowd")
    candidates_df = (
        _explode_ranks(affinity_df, col("count") + n)
        .join(
            materialize(_build_candidate_pools(items_df), "shelves"), ["shelf", "place"]
        )
        .select("user_id", "item_id", score.alias("score"))
        .union(seen_df.select("user_id", "item_id", lit(_SEEN_SENTINEL)))
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"))
        .filter(col("score") < _SEEN_SENTINEL)
    )
    return top_n(candidates_df, ["user_id"], "score", "item_id", n).select(
        "user_id", "rank", "item_id"
    )


def _explode_candidate_pools() -> Column:
    return explode(array("category", lit(_GLOBAL_POOL))).alias("shelf")


def _build_candidate_pools(items_df: DataFrame) -> DataFrame:
    """Rank each item (``place``) in its category and global pools, with its in-category and global probabilities."""
    popularity = col("appeal")
    pool_items_df = items_df.select(
        _explode_candidate_pools(), "item_id", popularity, (-popularity).alias("order")
    )
    ranked_df = scan(
        pool_items_df, ["shelf"], ["order", "item_id"], {"place": running_count()}
    )
    totals_df = pool_items_df.groupBy("shelf").agg(
        F.sum(popularity).alias("shelf_appeal")
    )
    return lookup_join(ranked_df, totals_df, ["shelf"]).select(
        "shelf",
        "place",
        "item_id",
        when(col("shelf") != _GLOBAL_POOL, popularity / col("shelf_appeal"))
        .otherwise(0.0)
        .alias("by_taste"),
        (popularity / items_df.agg(F.sum(popularity)).scalar()).alias("by_crowd"),
    )


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Repeat each row per rank (``place``) up to ``max_rank``, in chunks to bound array size for crawlers."""
    chunks_df = df.withColumn(
        "top", explode(sequence(lit(1), max_rank, lit(_MAX_RANKS_PER_ARRAY)))
    )
    chunk_end = least(max_rank, col("top") + _MAX_RANKS_PER_ARRAY - 1)
    return chunks_df.withColumn("place", explode(sequence("top", chunk_end)))


def _score_item_popularity(seen_df: DataFrame) -> DataFrame:
    """Return each item's category and popularity score (``appeal``), based on viewers and discounted for spikes.

    A promotion brings many viewers for a few hours and none the next day. The squared sum of the square
    roots of hourly viewer counts stays proportional to a steady rate but dampens such a spike.
    """
    hourly_df = seen_df.groupBy("item_id", window_end("event_ts", "1 hour")).agg(
        count("*").alias("viewers"), F.min("category_id").alias("category_id")
    )
    sum_sqrt_viewers = F.sum(F.round(sqrt("viewers") * 100).cast("bigint")) / 100
    return hourly_df.groupBy("item_id").agg(
        coalesce(F.min("category_id").cast("string"), lit("none")).alias("category"),
        ceil(100 * F.pow(sum_sqrt_viewers, 2) / count("*")).alias("appeal"),
    )
