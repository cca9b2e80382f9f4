"""Streaming page view and unique visitor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, when
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import Duration, window_end
from shopsignals.operators.bitmaps import build_bitmaps
from shopsignals.plans.behavior import is_view, filter_page_views
from shopsignals.plans.traffic.analysis import WINDOW_SIZE
from shopsignals.plans.traffic.summaries import (
    BITMAP_BITS,
    HASH_MULTIPLIER,
    BitmapStore,
    hash_views,
)
from shopsignals.sources.feeds import BEHAVIOR
from shopsignals.streaming import missed
from shopsignals.streaming.clock import (
    IN_ORDER_DELAY,
    to_watermark_time,
    from_watermark_time,
    apply_watermark,
)
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.replay import replay_logs

COUNTS_SCHEMA = "window_end timestamp, cnt bigint"
BITMAP_COUNTS = "live_visitor_counts"


def start_page_views(
    behavior: DataFrame,
    output: StreamOutput,
    size: Duration = WINDOW_SIZE,
    delay: Duration = IN_ORDER_DELAY,
) -> list[StreamingQuery]:
    """Append each window's view count to ``page_views`` when the window closes."""
    watermarked_df = apply_watermark(behavior, delay)
    counts_df = _count_per_window(
        filter_page_views(watermarked_df).select(
            to_watermark_time(window_end("event_ts", size))
        )
    )
    return missed.publish(
        counts_df,
        output,
        "page_views",
        _late_page_views("page_views", watermarked_df, size),
    )


def start_unique_visitors(
    behavior: DataFrame,
    output: StreamOutput,
    size: Duration = WINDOW_SIZE,
    delay: Duration = IN_ORDER_DELAY,
) -> list[StreamingQuery]:
    """Append each window's exact distinct visitor count to ``unique_visitors`` when the window closes.

    The state holds one row per open window and user, partitioned across tasks by user.
    """
    watermarked_df = apply_watermark(behavior, delay)
    views_df = filter_page_views(watermarked_df, "user_id").select(
        to_watermark_time(window_end("event_ts", size)), "user_id"
    )
    counts_df = _count_per_window(views_df.groupBy("due", "user_id").count())
    return missed.publish(
        counts_df,
        output,
        "unique_visitors",
        _late_page_views("unique_visitors", watermarked_df, size, "user_id"),
    )


def start_visitor_bitmap_upsert(
    behavior: DataFrame,
    output: StreamOutput,
    size: Duration = WINDOW_SIZE,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
    delay: Duration = IN_ORDER_DELAY,
) -> list[StreamingQuery]:
    """Upsert ``live_visitor_counts`` after every batch, without waiting for windows to close.

    The state holds the non-zero 64-bit words of the open windows' bitmaps. The words that a batch updates are
    merged into the stored bitmaps and recounted, so reprocessing a batch is idempotent.
    """
    watermarked_df = apply_watermark(behavior, delay)
    hashed_df = hash_views(watermarked_df, bits, multiplier)
    words_df = build_bitmaps(
        hashed_df.select("bit_offset", to_watermark_time(window_end("event_ts", size))),
        "bit_offset",
        "due",
    )

    def upsert(_: int, updates_df: DataFrame) -> None:
        BitmapStore(
            updates_df.sparkSession,
            output.folder,
            size,
            bits,
            multiplier,
            BITMAP_COUNTS,
        ).add(updates_df)

    bitmaps_df = words_df.select(
        from_watermark_time().alias("window_end"), "word", "bits"
    )
    late_capture = _late_page_views(BITMAP_COUNTS, watermarked_df, size, "user_id")
    return missed.for_each_batch(
        bitmaps_df, output, "visitor_bitmaps", upsert, late_capture, mode="update"
    )


def _late_page_views(
    table: str, watermarked_df: DataFrame, size: Duration, *required_columns: str
) -> missed.LateEventCapture:
    window_close_time = when(
        is_view() & all_not_null("event_ts", *required_columns),
        window_end("event_ts", size),
    )
    return missed.LateEventCapture(f"{table}_late", watermarked_df, window_close_time)


def _count_per_window(windowed_df: DataFrame) -> DataFrame:
    return (
        windowed_df.groupBy("due")
        .agg(count("*").alias("cnt"))
        .select(from_watermark_time().alias("window_end"), "cnt")
    )


def stream_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behavior log and return hourly page view counts."""
    return replay_logs(spark, data_dir, start_page_views, BEHAVIOR).read(
        spark, "page_views", COUNTS_SCHEMA
    )


def stream_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behavior log and return exact hourly unique visitor counts."""
    return replay_logs(spark, data_dir, start_unique_visitors, BEHAVIOR).read(
        spark, "unique_visitors", COUNTS_SCHEMA
    )


def stream_visitor_bitmap_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behavior log and return the keyed table of hourly bitmap counts."""
    output = replay_logs(spark, data_dir, start_visitor_bitmap_upsert, BEHAVIOR)
    return BitmapStore(spark, output.folder, counts=BITMAP_COUNTS).counts.read()
