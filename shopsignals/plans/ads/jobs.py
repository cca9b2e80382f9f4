"""Entry points for the ad click analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.functions.times import Duration
from shopsignals.plans.ads import analysis, fraud_model
from shopsignals.plans.ads.analysis import (
    DAY_TIMEZONE,
    DAILY_CLICK_LIMIT,
    WINDOW_SIZE,
    WINDOW_SLIDE,
)
from shopsignals.sinks.tables import write_table
from shopsignals.sources.feeds import (
    AD_CLICKS,
    BEHAVIOR,
    FRAUD_LABELS_SCHEMA,
    FRAUD_LABELS_TABLE,
)
from shopsignals.sources.readers import read_events, read_log, table_path
from shopsignals.workspace import cached, create_scratch_dir


def run_ad_clicks_by_province(
    spark: SparkSession,
    source: str,
    output: str,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
) -> DataFrame:
    """Count ad clicks per sliding window and province, and write ``ad_clicks_by_province``."""
    counts = analysis.ad_clicks_by_province(
        read_events(spark, AD_CLICKS, source, numbered=False), size, slide
    )
    return write_table(counts, output, "ad_clicks_by_province")


def run_ad_click_blacklist(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = DAILY_CLICK_LIMIT,
    day_zone: str = DAY_TIMEZONE,
    exclude_blocked: bool = False,
) -> DataFrame:
    """Cap each user's daily clicks on an ad, and warn once when the cap is exceeded.

    Writes ``passed_clicks``, ``click_warnings`` (which it returns) and ``ad_clicks_by_province``.
    The province counts include dropped clicks unless ``exclude_blocked`` is set.
    """
    with cached(
        analysis.cap_clicks(read_events(spark, AD_CLICKS, source), limit, day_zone)
    ) as capped_clicks:
        passed_clicks = write_table(
            analysis.passed_clicks(capped_clicks), output, "passed_clicks"
        )
        counts = analysis.ad_clicks_by_province(
            passed_clicks if exclude_blocked else capped_clicks
        )
        write_table(counts, output, "ad_clicks_by_province")
        return write_table(
            analysis.build_cap_warnings(capped_clicks, limit, day_zone),
            output,
            "click_warnings",
        )


def run_ad_click_routing(
    spark: SparkSession,
    source: str,
    output: str,
    limit: int = DAILY_CLICK_LIMIT,
    day_zone: str = DAY_TIMEZONE,
) -> DataFrame:
    """Route each click to the passed, warned or blocked output under ``ad_click_routing``."""
    capped_clicks = analysis.cap_clicks(
        read_events(spark, AD_CLICKS, source), limit, day_zone
    )
    return write_table(
        capped_clicks.withColumnRenamed("event_ts", "click_ts"),
        output,
        "ad_click_routing",
        route_by="status",
    )


def run_click_fraud_scores(
    spark: SparkSession, source: str, verdicts: str, output: str, retrain: bool = True
) -> DataFrame:
    """Score users for click fraud, training on the ``verdicts`` label table, and write ``click_fraud_scores``.

    The model is saved as ``click_fraud_model``; if ``retrain`` is false, the saved model is reused.
    """
    labels = spark.read.schema(FRAUD_LABELS_SCHEMA).parquet(verdicts)
    clicks = read_events(spark, AD_CLICKS, source)
    scores = fraud_model.score_click_fraud(
        clicks, labels, f"{output}/click_fraud_model", retrain
    )
    return write_table(scores, output, "click_fraud_scores")


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks per province in one-hour windows that slide every five seconds."""
    return run_ad_clicks_by_province(
        spark, table_path(data_dir, AD_CLICKS), create_scratch_dir(spark, "ads")
    )


def ad_clicks_by_province_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad clicks per sliding window and province, excluding clicks over the daily cap."""
    capped_clicks = analysis.cap_clicks(read_log(spark, AD_CLICKS, data_dir))
    return analysis.ad_clicks_by_province(analysis.passed_clicks(capped_clicks))


def ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for users who click one ad more than 100 times in a day."""
    return run_ad_click_blacklist(
        spark, table_path(data_dir, AD_CLICKS), create_scratch_dir(spark, "ads")
    )


def ad_click_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with its daily cap status."""
    return run_ad_click_routing(
        spark, table_path(data_dir, AD_CLICKS), create_scratch_dir(spark, "ads")
    )


def ad_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize billable and dropped clicks per ad and day."""
    return analysis.ad_fraud_summary(read_log(spark, AD_CLICKS, data_dir))


def ad_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last billable click in the preceding 24 hours."""
    return analysis.ad_click_attribution(
        read_log(spark, BEHAVIOR, data_dir), read_log(spark, AD_CLICKS, data_dir)
    )


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fraud score for every user who clicked an ad."""
    clicks_path = table_path(data_dir, AD_CLICKS)
    labels_path = table_path(data_dir, FRAUD_LABELS_TABLE)
    return run_click_fraud_scores(
        spark, clicks_path, labels_path, create_scratch_dir(spark, "ads")
    )
