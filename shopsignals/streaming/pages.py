"""Streaming URL rankings that late requests may still revise.

Lateness is evaluated per request against earlier arrivals, not against Spark's watermark, which
advances only between batches. Rankings and reports are therefore independent of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, when
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.times import Duration
from shopsignals.operators.lateness import compute_revised_counts
from shopsignals.operators.ranking import compute_revised_rankings, sliding_top_n
from shopsignals.operators.windows import SlidingWindow
from shopsignals.plans.pages import analysis
from shopsignals.plans.pages.analysis import (
    WATERMARK_DELAY,
    ALLOWED_LATENESS,
    TOP_N,
    WINDOW_SIZE,
    WINDOW_SLIDE,
    filter_page_requests,
)
from shopsignals.sinks import console
from shopsignals.sinks.keyed import KeyedTable, time_partition
from shopsignals.sources.feeds import ACCESS
from shopsignals.streaming.clock import require_arrival_order
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.replay import replay_logs
from shopsignals.streaming.revisions import compute_revisable_spans
from shopsignals.workspace import cached

REPORTS_SCHEMA = "window_end timestamp, label string, seq bigint, report string"


def get_ranking_table(spark: SparkSession, output: StreamOutput) -> KeyedTable:
    schema = "window_end timestamp, rank int, url string, cnt bigint"
    return KeyedTable(
        spark,
        output.path("hot_pages"),
        schema,
        ["window_end"],
        time_partition("window_end", "1 day"),
    )


def start_hot_pages(
    requests: DataFrame,
    output: StreamOutput,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    n: int = TOP_N,
    delay: Duration = WATERMARK_DELAY,
    lateness: Duration = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Upsert each window's top URLs into ``hot_pages`` when it closes, and again after late requests.

    Requests that are too late for all of their windows are appended to ``late_requests``.
    """
    require_arrival_order(requests)
    window = SlidingWindow.of(size, slide)
    page_requests = filter_page_requests(requests)
    shards = output.shards(requests.sparkSession, "hot_pages")

    def write_batch(batch_id: int, batch_df: DataFrame, spans: DataFrame) -> None:
        # Force a sort-merge join. If AQE chose a broadcast join, it would assign consecutive partitions of the batch
        # to each task. Only the first few partitions contain requests, so one task would get most of the rows.
        late_spans = spans.filter("kind = 'late'").hint("merge")
        output.append(
            batch_df.join(late_spans, "seq", "left_semi"), "late_requests", batch_id
        )
        with cached(
            sliding_top_n(spans.filter("kind != 'late'"), "url", window, n)
        ) as rankings:
            if output.echo:
                console.show(rankings.orderBy("window_end", "rank"), "hot_pages")
            get_ranking_table(batch_df.sparkSession, output).upsert(rankings)

    span_stream = compute_revisable_spans(
        requests, page_requests, "url", window, delay, lateness, shards
    )
    return output.for_each_batch_of(
        [page_requests, span_stream], "hot_pages", write_batch
    )


def start_hot_pages_live_reports(
    requests: DataFrame,
    output: StreamOutput,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    n: int = TOP_N,
    delay: Duration = WATERMARK_DELAY,
    lateness: Duration = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Print a top URL report when a window closes, and again for each late request that changes it.

    Reports are labelled ``closed`` or ``revised`` and are also appended to ``hot_page_reports``. A
    revised report carries the ``seq`` of the request that triggered it.
    """
    require_arrival_order(requests)
    window = SlidingWindow.of(size, slide)
    shards = output.shards(requests.sparkSession, "hot_page_reports")

    def write_batch(batch_id: int, spans: DataFrame) -> None:
        first_closed_end = window.end(
            lit(spans.agg(F.max("first_closed")).first()[0]).cast("bigint")
        )
        counts = spans.filter("kind = 'count'")
        with (
            cached(sliding_top_n(counts, "url", window, n)) as rankings,
            cached(
                compute_revised_counts(
                    counts, spans.filter("kind = 'revision'"), "url", window
                )
            ) as revisions,
        ):
            closed_rankings = rankings.filter(col("window_end") >= first_closed_end)
            all_rankings = closed_rankings.unionByName(
                compute_revised_rankings(rankings, revisions, "url", n),
                allowMissingColumns=True,
            )
            labelled = all_rankings.withColumn(
                "label", when(col("seq").isNull(), "closed").otherwise("revised")
            )
            with cached(
                analysis.format_hot_pages_report(labelled, "label", "seq")
            ) as reports:
                console.print_texts(
                    reports.orderBy("window_end", "seq"),
                    format_string("[%s] %s", "label", "report"),
                )
                output.append(reports, "hot_page_reports", batch_id)

    span_stream = compute_revisable_spans(
        requests, filter_page_requests(requests), "url", window, delay, lateness, shards
    )
    return output.for_each_batch_of([span_stream], "hot_page_reports", write_batch)


def stream_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log and return the resulting table of top URLs."""
    return get_ranking_table(
        spark, replay_logs(spark, data_dir, start_hot_pages, ACCESS, fit_delay=False)
    ).read()


def stream_hot_pages_live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log, printing each report, and return all reports."""
    output = replay_logs(
        spark, data_dir, start_hot_pages_live_reports, ACCESS, fit_delay=False
    )
    return output.read(spark, "hot_page_reports", REPORTS_SCHEMA)
