"""URL popularity from parsed requests. Only GETs are counted; URLs are not normalized and static files are included."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, inline, lit

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, to_utc_date
from shopsignals.operators.graphs import page_rank
from shopsignals.operators.lateness import (
    accepted_event_spans,
    count_revisions,
    is_too_late,
    add_watermarks,
)
from shopsignals.operators.patterns import find_adjacent_pairs
from shopsignals.operators.ranking import format_ranking_reports, sliding_top_n
from shopsignals.operators.timeline import Timeline
from shopsignals.operators.windows import SlidingWindow, build_event_spans
from shopsignals.plans.behavior import SESSION_GAP
from shopsignals.workspace import materialize

WINDOW_SIZE = "10 minutes"
WINDOW_SLIDE = "5 seconds"
TOP_N = 3
WATERMARK_DELAY = "1 second"
ALLOWED_LATENESS = "1 minute"

# A frequent-items sketch tracking k items over N rows has a count error of at most this factor * N / k.
_SKETCH_ERROR_FACTOR = 3.5


def filter_page_requests(requests: DataFrame) -> DataFrame:
    return requests.filter((col("method") == "GET") & all_not_null("event_ts", "url"))


def hot_pages(
    requests: DataFrame,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    n: int = TOP_N,
) -> DataFrame:
    """Return the ``n`` most requested URLs per sliding window, including all late requests."""
    window = SlidingWindow.of(size, slide)
    return sliding_top_n(
        build_event_spans(filter_page_requests(requests), ["url"], window),
        "url",
        window,
        n,
    )


def format_hot_pages_report(rankings: DataFrame, *label_columns: str) -> DataFrame:
    """Format URL rankings as one text report per window and combination of ``label_columns`` values."""
    return format_ranking_reports(
        rankings, "url", "url", ["window_end", *label_columns]
    )


def add_arrival_watermark(
    requests: DataFrame,
    delay: Duration = WATERMARK_DELAY,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Return GET requests with the ``watermark`` at their arrival. Requests of any method advance the watermark."""
    return filter_page_requests(add_watermarks(requests, delay, timeline=timeline))


def rank_hot_pages_with_lateness(
    watermarked_requests: DataFrame,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    n: int = TOP_N,
    lateness: Duration = ALLOWED_LATENESS,
) -> DataFrame:
    """Return each window's final ranking, accepting late requests for only ``lateness`` after the window ends."""
    window = SlidingWindow.of(size, slide)
    return sliding_top_n(
        accepted_event_spans(watermarked_requests, ["url"], window, lateness),
        "url",
        window,
        n,
    )


def late_requests(
    watermarked_requests: DataFrame,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    lateness: Duration = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the requests that exceeded the allowed lateness for all of their windows."""
    return watermarked_requests.filter(
        is_too_late(SlidingWindow.of(size, slide), lateness)
    ).drop("watermark")


def compute_page_count_revisions(
    watermarked_requests: DataFrame,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    lateness: Duration = ALLOWED_LATENESS,
) -> DataFrame:
    """Return each revision that a late request makes to an already emitted count."""
    return count_revisions(
        watermarked_requests, "url", SlidingWindow.of(size, slide), lateness
    )


def approx_hot_pages(
    requests: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the URLs with at least ``share`` of a UTC day's requests, using a fixed-size frequent-items sketch.

    There are no false negatives, no URL below ``share - tolerance`` is returned, and ``est_cnt`` is within
    ``tolerance * day_total`` of the true count. Tasks shuffle one sketch per day rather than individual URLs.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError(
            f"expected 0 < tolerance < share <= 1, got {tolerance} and {share}"
        )
    max_error = tolerance / 2
    top_k = math.ceil(1 / (share - tolerance))
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    daily_top_urls = (
        filter_page_requests(requests)
        .groupBy(to_utc_date("event_ts").alias("request_day"))
        .agg(
            call_function(
                "approx_top_k", col("url"), lit(top_k), lit(max_items_tracked)
            ).alias("top"),
            count("*").alias("day_total"),
        )
    )
    estimates = daily_top_urls.select(
        "request_day", inline("top").alias("url", "est_cnt"), "day_total"
    )
    return estimates.filter(col("est_cnt") >= (share - max_error) * col("day_total"))


def compute_page_rank(
    requests: DataFrame,
    within: Duration = SESSION_GAP,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Compute each URL's PageRank over the transitions between consecutive requests from the same IP address."""
    clickstream = materialize(
        filter_page_requests(requests).select("ip", "event_ts", "seq", "url"),
        "page-trail",
    )
    edges = (
        find_adjacent_pairs(clickstream, ["ip"], within, recall=["url"])
        .select(col("previous.url").alias("source"), col("url").alias("target"))
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    nodes = clickstream.select(col("url").alias("node")).distinct()
    return page_rank(nodes, edges, damping, iterations).withColumnRenamed("node", "url")
