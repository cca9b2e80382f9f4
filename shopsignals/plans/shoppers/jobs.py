"""Entry points for the shopping journey analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.plans.shoppers import analysis, cart_model
from shopsignals.sinks.tables import write_table
from shopsignals.sources.feeds import BEHAVIOR
from shopsignals.sources.readers import read_events, read_log, table_path
from shopsignals.workspace import create_scratch_dir


def run_cart_conversion_scores(
    spark: SparkSession, source: str, output: str, retrain: bool = True
) -> DataFrame:
    """Score the latest day's carts and write the results to ``cart_conversion_scores``.

    The model is saved as ``cart_conversion_model``. If ``retrain`` is false, the saved model is reused.
    """
    behavior = read_events(spark, BEHAVIOR, source)
    scores = cart_model.score_cart_conversion(
        behavior, f"{output}/cart_conversion_model", retrain
    )
    return write_table(scores, output, "cart_conversion_scores")


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events with a 30-minute inactivity gap."""
    return analysis.visitor_sessions(read_log(spark, BEHAVIOR, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view, add-to-cart and purchase funnel counts for each category."""
    return analysis.purchase_funnel(read_log(spark, BEHAVIOR, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-to-cart events with no purchase within one hour."""
    return analysis.abandoned_carts(read_log(spark, BEHAVIOR, data_dir))


def cart_conversion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted conversion probability and actual outcome for each of the latest day's carts."""
    return run_cart_conversion_scores(
        spark, table_path(data_dir, BEHAVIOR), create_scratch_dir(spark, "shoppers")
    )
