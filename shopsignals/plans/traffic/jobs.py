"""Entry points for the traffic analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.functions.times import Duration
from shopsignals.plans.traffic import analysis, forecast, summaries
from shopsignals.plans.traffic.analysis import WINDOW_SIZE
from shopsignals.plans.traffic.incremental import HourlyTrafficStore
from shopsignals.plans.traffic.summaries import (
    BITMAP_BITS,
    HASH_MULTIPLIER,
    BitmapStore,
)
from shopsignals.sinks.tables import write_table
from shopsignals.sources.feeds import BEHAVIOR
from shopsignals.sources.loads import BACKFILL_LOADS, read_loads
from shopsignals.sources.readers import read_events, read_log, table_path
from shopsignals.workspace import create_scratch_dir


def run_page_views(
    spark: SparkSession, source: str, output: str, size: Duration = WINDOW_SIZE
) -> DataFrame:
    """Write view counts per tumbling window to the ``page_views`` table."""
    return write_table(
        analysis.page_views(_read_behavior(spark, source), size), output, "page_views"
    )


def run_unique_visitors(
    spark: SparkSession, source: str, output: str, size: Duration = WINDOW_SIZE
) -> DataFrame:
    """Write exact unique visitor counts per tumbling window to the ``unique_visitors`` table."""
    return write_table(
        analysis.unique_visitors(_read_behavior(spark, source), size),
        output,
        "unique_visitors",
    )


def run_unique_visitors_bitmap(
    spark: SparkSession,
    source: str,
    output: str,
    size: Duration = WINDOW_SIZE,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Add visitors to each window's stored bitmap and upsert its count into ``visitor_bitmap_counts``.

    Runs over different sources accumulate; reruns are idempotent.
    """
    store = BitmapStore(spark, output, size, bits, multiplier)
    store.add(
        summaries.visitor_bitmaps(_read_behavior(spark, source), size, bits, multiplier)
    )
    return store.counts.read()


def run_visitor_bitmap_rollup(
    spark: SparkSession,
    output: str,
    size: Duration = WINDOW_SIZE,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Roll up the bitmaps in ``output`` to daily, new and cumulative visitor counts without reading events."""
    bitmaps_df = BitmapStore(spark, output, size, bits, multiplier).bitmaps.read()
    return write_table(
        summaries.roll_up_visitor_bitmaps(bitmaps_df, size),
        output,
        "visitor_bitmap_rollup",
    )


def run_approx_unique_visitors(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Write hourly ``visitor_sketches`` per category and estimate daily and overall visitors from them."""
    sketches_df = write_table(
        summaries.build_visitor_sketches(_read_behavior(spark, source)),
        output,
        "visitor_sketches",
    )
    return write_table(
        summaries.estimate_unique_visitors(sketches_df),
        output,
        "approx_unique_visitors",
    )


def run_merge_hourly_traffic(
    spark: SparkSession, source: str, output: str, loads: int = 1
) -> DataFrame:
    """Merge a table of new behavior events into ``hourly_traffic`` in one or more incremental loads."""
    store = HourlyTrafficStore(spark, output)
    for load_df in read_loads(spark, BEHAVIOR, source, loads):
        store.merge(load_df)
    return store.read()


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    return run_page_views(
        spark, table_path(data_dir, BEHAVIOR), create_scratch_dir(spark, "traffic")
    )


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact unique visitor counts per hour."""
    return run_unique_visitors(
        spark, table_path(data_dir, BEHAVIOR), create_scratch_dir(spark, "traffic")
    )


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique visitors per hour using bounded-size bitmaps."""
    return run_unique_visitors_bitmap(
        spark, table_path(data_dir, BEHAVIOR), create_scratch_dir(spark, "traffic")
    )


def visitor_bitmap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, new and cumulative visitor counts from stored hourly bitmaps."""
    output = create_scratch_dir(spark, "traffic")
    BitmapStore(spark, output).bitmaps.append(
        summaries.visitor_bitmaps(read_log(spark, BEHAVIOR, data_dir))
    )
    return run_visitor_bitmap_rollup(spark, output)


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running bitmap count of unique visitors within each hour, in arrival order."""
    return summaries.count_running_unique_visitors(read_log(spark, BEHAVIOR, data_dir))


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per category, by day and overall."""
    return run_approx_unique_visitors(
        spark, table_path(data_dir, BEHAVIOR), create_scratch_dir(spark, "traffic")
    )


def rolling_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact unique visitor counts over a 24-hour window that slides every five minutes."""
    return analysis.rolling_unique_visitors(read_log(spark, BEHAVIOR, data_dir))


def page_views_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views per hour that a stream with no watermark delay would drop as late."""
    return analysis.count_page_views_with_late_drops(
        read_log(spark, BEHAVIOR, data_dir)
    )


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of views, visitors, purchases and buyers."""
    return analysis.summarize_traffic(read_log(spark, BEHAVIOR, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new visitors."""
    return analysis.compute_visitor_retention(read_log(spark, BEHAVIOR, data_dir))


def merge_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly traffic table from the full log in incremental loads and return it."""
    output = create_scratch_dir(spark, "traffic")
    return run_merge_hourly_traffic(
        spark, table_path(data_dir, BEHAVIOR), output, BACKFILL_LOADS
    )


def category_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly views per category for the latest day."""
    return forecast.forecast_category_traffic(read_log(spark, BEHAVIOR, data_dir))


def _read_behavior(spark: SparkSession, source: str) -> DataFrame:
    return read_events(spark, BEHAVIOR, source, numbered=False)
