"""Entry points for the marketing analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.functions.times import Duration
from shopsignals.plans.marketing import analysis
from shopsignals.plans.marketing.analysis import WINDOW_SIZE, WINDOW_SLIDE
from shopsignals.sinks.tables import write_table
from shopsignals.sources.feeds import MARKETING
from shopsignals.sources.readers import read_events, read_log, table_path
from shopsignals.workspace import create_scratch_dir


def run_channel_counts(
    spark: SparkSession,
    source: str,
    output: str,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
) -> DataFrame:
    """Count marketing events per sliding window, channel and behavior, and write the result to ``channel_counts``."""
    counts_df = analysis.channel_counts(
        read_events(spark, MARKETING, source, numbered=False), size, slide
    )
    return write_table(counts_df, output, "channel_counts")


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events per channel and behavior over a one-day window, sliding every five seconds."""
    return run_channel_counts(
        spark, table_path(data_dir, MARKETING), create_scratch_dir(spark, "marketing")
    )


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily reach, purchase rate and uninstall rate."""
    return analysis.compute_channel_conversion(read_log(spark, MARKETING, data_dir))
