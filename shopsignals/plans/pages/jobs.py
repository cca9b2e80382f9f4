"""Entry points for the URL analysis jobs. All jobs read the web server access log and skip malformed lines.

``zone`` is the time zone of the timestamps in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.functions.times import Duration
from shopsignals.operators.lateness import arrival_timeline
from shopsignals.plans.pages import analysis
from shopsignals.plans.pages.analysis import (
    WATERMARK_DELAY,
    ALLOWED_LATENESS,
    TOP_N,
    WINDOW_SIZE,
    WINDOW_SLIDE,
)
from shopsignals.sinks.tables import write_reports, write_table
from shopsignals.sources.feeds import ACCESS
from shopsignals.sources.readers import (
    read_events,
    read_log,
    read_raw,
    table_path,
    to_events,
)
from shopsignals.workspace import cached, materialize, create_scratch_dir


def run_hot_pages(
    spark: SparkSession,
    source: str,
    output: str,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    n: int = TOP_N,
    zone: str = "UTC",
) -> DataFrame:
    """Rank the most requested URLs per sliding window and write them to ``hot_pages``."""
    requests = read_events(spark, ACCESS, source, numbered=False, zone=zone)
    return write_table(
        analysis.hot_pages(requests, size, slide, n), output, "hot_pages"
    )


def run_hot_pages_report(
    spark: SparkSession,
    source: str,
    output: str,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    n: int = TOP_N,
    zone: str = "UTC",
) -> DataFrame:
    """Write a text report of each window's top URLs to ``hot_pages_report`` and ``hot_pages_report_text``."""
    rankings = analysis.hot_pages(
        read_events(spark, ACCESS, source, numbered=False, zone=zone), size, slide, n
    )
    return write_reports(
        analysis.format_hot_pages_report(rankings), output, "hot_pages_report"
    )


def run_hot_pages_with_lateness(
    spark: SparkSession,
    source: str,
    output: str,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    n: int = TOP_N,
    delay: Duration = WATERMARK_DELAY,
    lateness: Duration = ALLOWED_LATENESS,
    zone: str = "UTC",
) -> DataFrame:
    """Rank URLs as a streaming job would, accepting late requests only within the allowed lateness.

    Writes the final rankings to ``hot_pages_with_lateness`` and the requests dropped from all
    of their windows to ``late_requests``.
    """
    with cached(
        _read_requests_with_watermark(spark, source, delay, zone)
    ) as watermarked_requests:
        write_table(
            analysis.late_requests(watermarked_requests, size, slide, lateness),
            output,
            "late_requests",
        )
        rankings = analysis.rank_hot_pages_with_lateness(
            watermarked_requests, size, slide, n, lateness
        )
        return write_table(rankings, output, "hot_pages_with_lateness")


def run_late_requests(
    spark: SparkSession,
    source: str,
    output: str,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    delay: Duration = WATERMARK_DELAY,
    lateness: Duration = ALLOWED_LATENESS,
    zone: str = "UTC",
) -> DataFrame:
    """Write the GET requests that arrived too late for all of their windows to ``late_requests``."""
    late_df = analysis.late_requests(
        _read_requests_with_watermark(spark, source, delay, zone), size, slide, lateness
    )
    return write_table(late_df, output, "late_requests")


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most requested URLs per ten-minute window, sliding every five seconds."""
    return run_hot_pages(
        spark, table_path(data_dir, ACCESS), create_scratch_dir(spark, "pages")
    )


def hot_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's hot page ranking as a text report."""
    return run_hot_pages_report(
        spark, table_path(data_dir, ACCESS), create_scratch_dir(spark, "pages")
    )


def hot_pages_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top URLs per window with an allowed lateness of one minute."""
    return run_hot_pages_with_lateness(
        spark, table_path(data_dir, ACCESS), create_scratch_dir(spark, "pages")
    )


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GET requests that arrived too late for all of their windows."""
    return run_late_requests(
        spark, table_path(data_dir, ACCESS), create_scratch_dir(spark, "pages")
    )


def page_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of revisions that late requests make to already emitted counts."""
    watermarked_requests = _read_requests_with_watermark(
        spark, table_path(data_dir, ACCESS), WATERMARK_DELAY
    ).select("seq", "url", "event_ts", "watermark")
    return analysis.compute_page_count_revisions(
        materialize(watermarked_requests, "stamped-requests")
    )


def approx_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs with at least 0.5% of a day's requests, using bounded memory."""
    return analysis.approx_hot_pages(read_log(spark, ACCESS, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's PageRank in the visitor navigation graph."""
    return analysis.compute_page_rank(read_log(spark, ACCESS, data_dir))


def _read_requests_with_watermark(
    spark: SparkSession, source: str, delay: Duration, zone: str = "UTC"
) -> DataFrame:
    raw_df = read_raw(spark, ACCESS, source)
    return analysis.add_arrival_watermark(
        to_events(raw_df, ACCESS, zone), delay, arrival_timeline(raw_df)
    )
