"""Entry points for the item analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.functions.times import Duration
from shopsignals.plans.items import analysis, recommendations
from shopsignals.plans.items.analysis import TOP_N, WINDOW_SIZE, WINDOW_SLIDE
from shopsignals.sinks.tables import write_reports, write_table
from shopsignals.sources.feeds import BEHAVIOR
from shopsignals.sources.readers import read_events, read_log, table_path
from shopsignals.workspace import create_scratch_dir


def run_hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    n: int = TOP_N,
) -> DataFrame:
    """Rank the most viewed items per sliding window and write them to ``hot_items``."""
    behavior_df = read_events(spark, BEHAVIOR, source, numbered=False)
    return write_table(
        analysis.hot_items(behavior_df, size, slide, n), output, "hot_items"
    )


def run_hot_items_report(
    spark: SparkSession,
    source: str,
    output: str,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    n: int = TOP_N,
) -> DataFrame:
    """Write a text report of each window's top items to ``hot_items_report`` and ``hot_items_report_text``."""
    rankings_df = analysis.hot_items(
        read_events(spark, BEHAVIOR, source, numbered=False), size, slide, n
    )
    return write_reports(
        analysis.hot_items_report(rankings_df), output, "hot_items_report"
    )


def run_item_recommendations(
    spark: SparkSession,
    source: str,
    output: str,
    n: int = recommendations.NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend unseen items per user from views before the latest day and write them to ``item_recommendations``."""
    training_df = recommendations.get_training_views(
        read_events(spark, BEHAVIOR, source, numbered=False)
    )
    return write_table(
        recommendations.recommend(training_df, n), output, "item_recommendations"
    )


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per one-hour window, sliding every five minutes."""
    return run_hot_items(
        spark, table_path(data_dir, BEHAVIOR), create_scratch_dir(spark, "items")
    )


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's hot item ranking as a text report."""
    return run_hot_items_report(
        spark, table_path(data_dir, BEHAVIOR), create_scratch_dir(spark, "items")
    )


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view counts per item and window that underlie the hot item ranking."""
    return analysis.item_window_counts(read_log(spark, BEHAVIOR, data_dir))


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks of consecutive windows in the top five."""
    return analysis.find_hot_item_streaks(
        analysis.hot_items(read_log(spark, BEHAVIOR, data_dir))
    )


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per category and hour."""
    return analysis.rank_hot_items_by_category(read_log(spark, BEHAVIOR, data_dir))


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that the most users view immediately after each item."""
    return analysis.rank_next_viewed_items(read_log(spark, BEHAVIOR, data_dir))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items for each user."""
    return run_item_recommendations(
        spark, table_path(data_dir, BEHAVIOR), create_scratch_dir(spark, "items")
    )
