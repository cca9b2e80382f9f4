"""Streaming top-N ranking of the most viewed items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.times import Duration
from shopsignals.operators.ranking import top_n
from shopsignals.operators.windows import SlidingWindow, explode_steps
from shopsignals.plans.behavior import filter_page_views
from shopsignals.plans.items.analysis import TOP_N, WINDOW_SIZE, WINDOW_SLIDE
from shopsignals.sources.feeds import BEHAVIOR
from shopsignals.streaming.clock import IN_ORDER_DELAY, apply_watermark
from shopsignals.streaming.contenders import compute_top_n_candidate_steps
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.replay import replay_logs

RANKING_SCHEMA = "window_end timestamp, rank int, item_id bigint, cnt bigint"


def start_hot_items(
    behavior: DataFrame,
    output: StreamOutput,
    size: Duration = WINDOW_SIZE,
    slide: Duration = WINDOW_SLIDE,
    n: int = TOP_N,
    delay: Duration = IN_ORDER_DELAY,
) -> list[StreamingQuery]:
    """Append each sliding window's most viewed items to ``hot_items`` when the window closes.

    The state is one count per item and slide interval with views, retained until the last window covering that
    interval closes. A late view is excluded from closed windows but still counts in those that are open.
    """
    watermarked_df = apply_watermark(behavior, delay)
    window = SlidingWindow.of(size, slide)
    views_df = filter_page_views(watermarked_df, "item_id")
    shards = output.shards(behavior.sparkSession, "hot_items")
    candidates_df = compute_top_n_candidate_steps(
        watermarked_df, views_df, "item_id", window, n, shards
    )

    def write_rankings(batch_id: int, steps_df: DataFrame) -> None:
        top_steps_df = top_n(
            steps_df.filter(col("cnt") > 0), ["first", "last"], "cnt", "item_id", n
        )
        counts_df = explode_steps(top_steps_df, ["item_id", "cnt"], window)
        rankings_df = top_n(counts_df, ["window_end"], "cnt", "item_id", n).select(
            "window_end", "rank", "item_id", "cnt"
        )
        output.append(rankings_df, "hot_items", batch_id)

    def write_late_views_and_rankings(
        batch_id: int, steps_df: DataFrame, batch_df: DataFrame
    ) -> None:
        if late_marker := steps_df.filter(col("cnt") == 0).first():
            output.append(
                batch_df.filter(window.first("event_ts") < late_marker["first"]),
                "hot_items_late",
                batch_id,
            )
        write_rankings(batch_id, steps_df)

    if output.keep_late:
        return output.for_each_batch_of(
            [candidates_df, views_df], "hot_items", write_late_views_and_rankings
        )
    return output.for_each_batch_of([candidates_df], "hot_items", write_rankings)


def stream_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behavior log and return the five most viewed items of each one-hour sliding window."""
    return replay_logs(spark, data_dir, start_hot_items, BEHAVIOR).read(
        spark, "hot_items", RANKING_SCHEMA
    )
