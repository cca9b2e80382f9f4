"""Entry points for raw data ingestion and feed quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.plans.ingest import analysis
from shopsignals.sinks.tables import write_table
from shopsignals.sources.feeds import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LANDING_FEEDS,
    LANDING_SCHEMA,
    LANDING_TABLE,
    LOGINS,
    ORDERS,
    RECEIPTS,
    Feed,
)
from shopsignals.sources.parsing import (
    MalformedLineError,
    select_valid_events,
    validate_lines,
    filter_rejected_lines,
)
from shopsignals.sources.readers import is_text, read_lines, read_log, table_path
from shopsignals.sources.text import read_text_in_sequence
from shopsignals.workspace import create_scratch_dir


def run_ingest(
    spark: SparkSession,
    feed: Feed,
    source: str,
    output: str,
    strict: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Parse a feed's raw lines, from text files or a table of lines, into typed events.

    Valid lines are written to ``FEED_events`` and malformed lines, unchanged, to ``FEED_quarantine``. With
    ``strict``, a malformed line fails the job before anything is written. ``zone`` is the access log's time zone.

    Each run overwrites both tables. Sequence numbers for text files continue from earlier runs, as recorded in
    ``FEED_files``, so that the results of successive runs can be merged in order.
    """
    if strict and (
        rejected_row := filter_rejected_lines(
            validate_lines(read_lines(spark, feed, source), feed, zone)
        ).first()
    ):
        raise MalformedLineError(
            f"{feed.name} line {rejected_row.seq} ({rejected_row.reason}): {rejected_row.line!r}"
        )
    if is_text(spark, source):
        lines_df = read_text_in_sequence(spark, source, f"{output}/{feed.name}_files")
    else:
        lines_df = read_lines(spark, feed, source)
    # Parsing twice is cheaper than caching every line.
    validated_df = validate_lines(lines_df, feed, zone)
    malformed_df = filter_rejected_lines(validated_df).select("seq", "reason", "line")
    write_table(
        malformed_df.limit(0) if strict else malformed_df,
        output,
        f"{feed.name}_quarantine",
    )
    return write_table(
        select_valid_events(validated_df, feed), output, f"{feed.name}_events"
    )


def run_ingest_quarantine(
    spark: SparkSession, landing: str, access: str, output: str
) -> DataFrame:
    """Write malformed lines from the landing table and the access log to ``quarantine``, routed by feed."""
    landing_df = spark.read.schema(LANDING_SCHEMA).parquet(landing)
    malformed_df = analysis.find_malformed_lines(
        landing_df, read_lines(spark, ACCESS, access)
    )
    routed_df = malformed_df.withColumn("route", analysis.quarantine_route())
    return write_table(routed_df, output, "quarantine", route_by="route").drop("route")


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse shopper behavior lines from the landing table into typed events."""
    return _ingest_landed(spark, BEHAVIOR, data_dir)


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ad click lines from the landing table into typed events."""
    return _ingest_landed(spark, AD_CLICKS, data_dir)


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse login lines from the landing table into typed events."""
    return _ingest_landed(spark, LOGINS, data_dir)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order lines from the landing table into typed events."""
    return _ingest_landed(spark, ORDERS, data_dir)


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse receipt lines from the landing table into typed events."""
    return _ingest_landed(spark, RECEIPTS, data_dir)


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse web server access log lines into typed requests."""
    return run_ingest(
        spark, ACCESS, table_path(data_dir, ACCESS), create_scratch_dir(spark, "ingest")
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines of all six feed formats, each with its rejection reason."""
    landing_path = table_path(data_dir, LANDING_TABLE)
    access_path = table_path(data_dir, ACCESS)
    return run_ingest_quarantine(
        spark, landing_path, access_path, create_scratch_dir(spark, "ingest")
    )


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-order event statistics for each log."""
    return analysis.profile_feed_disorder(
        {feed.table: read_log(spark, feed, data_dir) for feed in LANDING_FEEDS}
    )


def _ingest_landed(spark: SparkSession, feed: Feed, data_dir: str) -> DataFrame:
    return run_ingest(
        spark,
        feed,
        table_path(data_dir, LANDING_TABLE),
        create_scratch_dir(spark, "ingest"),
    )
