"""Item popularity metrics from behavior events. Repeated and late-arriving views are all counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, unix_micros

from shopsignals.functions.times import Duration, to_micros, window_end
from shopsignals.operators.patterns import find_adjacent_pairs
from shopsignals.operators.ranking import format_ranking_reports, sliding_top_n, top_n
from shopsignals.operators.windows import (
    SlidingWindow,
    build_event_spans,
    sliding_counts,
)
from shopsignals.plans.behavior import SESSION_GAP, filter_page_views

WINDOW_SIZE = "1 hour"
WINDOW_SLIDE = "5 minutes"
TOP_N = 5


def item_window_counts(
    behavior: DataFrame, size: Duration = WINDOW_SIZE, slide: Duration = WINDOW_SLIDE
) -> DataFrame:
    """Count views per item and sliding window, omitting windows in which the item has no views."""
    return sliding_counts(
        filter_page_views(behavior, "item_id"),
        ["item_id"],
        SlidingWindow.of(size, slide),
    )


def hot_items(
    behavior: DataFrame,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    n: int = TOP_N,
) -> DataFrame:
    """Return the ``n`` most viewed items per sliding window, breaking ties by lowest item ID."""
    window = SlidingWindow.of(size, slide)
    return sliding_top_n(
        build_event_spans(filter_page_views(behavior, "item_id"), ["item_id"], window),
        "item_id",
        window,
        n,
    )


def hot_items_report(rankings_df: DataFrame) -> DataFrame:
    """Format the output of ``hot_items`` as one text report per window."""
    return format_ranking_reports(rankings_df, "item_id", "item")


def find_hot_item_streaks(
    rankings_df: DataFrame, slide: Duration = WINDOW_SLIDE
) -> DataFrame:
    """Find each streak of consecutive windows in which an item is ranked, with its best rank and peak count.

    The input has at most one row per item and window, regardless of the item's view count.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy("item_id").orderBy("window_end"))
        .cast("bigint")
    )
    return (
        rankings_df.withColumn(
            "streak", unix_micros("window_end") - row_number * to_micros(slide)
        )
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def rank_hot_items_by_category(
    behavior: DataFrame, size: Duration = WINDOW_SIZE, n: int = TOP_N
) -> DataFrame:
    """Return the ``n`` most viewed items per tumbling window and category, with their share of the category's views."""
    group_keys = ["window_end", "category_id"]
    counts_df = (
        filter_page_views(behavior, "item_id", "category_id")
        .groupBy(window_end("event_ts", size), "category_id", "item_id")
        .agg(count("*").alias("cnt"))
    )
    totals_df = counts_df.groupBy(*group_keys).agg(F.sum("cnt").alias("total"))
    ranked_df = top_n(counts_df, group_keys, "cnt", "item_id", n).join(
        totals_df, group_keys
    )
    return ranked_df.select(
        *group_keys,
        "rank",
        "item_id",
        "cnt",
        (col("cnt") / col("total")).alias("view_share"),
    )


def rank_next_viewed_items(
    behavior: DataFrame, within: Duration = SESSION_GAP, n: int = TOP_N
) -> DataFrame:
    """For each item, return the top ``n`` other items viewed immediately after it, ranked by distinct users."""
    views_df = filter_page_views(behavior, "user_id", "item_id").select(
        "user_id", "event_ts", "seq", "item_id"
    )
    transitions_df = (
        find_adjacent_pairs(views_df, ["user_id"], within, recall=["item_id"])
        .select("user_id", "previous.item_id", col("item_id").alias("next_item_id"))
        .filter(col("item_id") != col("next_item_id"))
        .groupBy("item_id", "next_item_id")
        .agg(count_distinct("user_id").alias("user_count"))
    )
    ranked_df = top_n(transitions_df, ["item_id"], "user_count", "next_item_id", n)
    return ranked_df.select("item_id", "rank", "next_item_id", "user_count")
