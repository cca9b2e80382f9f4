"""Unique visitor counts from bounded-size summaries that can be stored and merged later.

A *bitmap* has one bit per hashed user ID. Users whose hashes collide are counted once, so it can
undercount but never overcount. A *sketch* is a HyperLogLog sketch of a few kilobytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
)

from shopsignals.functions.hashing import bit_offset
from shopsignals.functions.times import (
    Duration,
    to_micros,
    subtract_duration,
    to_utc_date,
    window_end,
)
from shopsignals.operators.bitmaps import build_bitmaps, count_bits, merge_bitmaps
from shopsignals.operators.timeline import ARRIVAL_ORDER, Timeline, running_count
from shopsignals.plans.behavior import filter_page_views
from shopsignals.plans.traffic.analysis import WINDOW_SIZE
from shopsignals.sinks.keyed import KeyedTable, time_partition
from shopsignals.workspace import cached

# Bitmap size in bits (64 MiB when full) and the hash function's multiplier.
BITMAP_BITS = 2**29
HASH_MULTIPLIER = 61

# 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14
_PARTITION_INTERVAL = "6 hours"


def hash_views(
    behavior: DataFrame, bits: int = BITMAP_BITS, multiplier: int = HASH_MULTIPLIER
) -> DataFrame:
    """Return page views with a non-null ``user_id``, adding its hash as ``bit_offset``."""
    return filter_page_views(behavior, "user_id").withColumn(
        "bit_offset", bit_offset(col("user_id"), bits, multiplier)
    )


def visitor_bitmaps(
    behavior: DataFrame,
    size: Duration = WINDOW_SIZE,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Build one visitor bitmap per tumbling window."""
    return build_bitmaps(
        hash_views(behavior, bits, multiplier),
        "bit_offset",
        window_end("event_ts", size),
    )


class BitmapStore:
    """Stores each window's visitor bitmap and count, and updates them incrementally.

    Adding visitors is idempotent, so a load or batch can safely be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        size: Duration = WINDOW_SIZE,
        bits: int = BITMAP_BITS,
        multiplier: int = HASH_MULTIPLIER,
        counts: str = "visitor_bitmap_counts",
    ) -> None:
        partition = time_partition("window_end", _PARTITION_INTERVAL)
        # Bitmaps built with different parameters must never be merged, so each configuration has its own table.
        path = f"{output}/visitor_bitmaps_{to_micros(size)}us_{bits}_{multiplier}"
        schema = "window_end timestamp, word bigint, bits bigint"
        self.bitmaps = KeyedTable(
            spark, path, schema, ["window_end", "word"], partition
        )
        self.counts = KeyedTable(
            spark,
            f"{output}/{counts}",
            "window_end timestamp, cnt bigint",
            ["window_end"],
            partition,
        )

    def add(self, bitmaps_df: DataFrame) -> None:
        with cached(bitmaps_df):
            partitions = self.bitmaps.partitions_of(bitmaps_df)
            if not partitions:
                return
            merged_df = merge_bitmaps(
                self.bitmaps.read_for_update(partitions).unionByName(bitmaps_df),
                "window_end",
            )
            self.bitmaps.replace_partitions(merged_df)
        counts_df = (
            self.bitmaps.read_for_update(partitions)
            .groupBy("window_end")
            .agg(count_bits().alias("cnt"))
        )
        self.counts.rebuild_partitions(counts_df)


def roll_up_visitor_bitmaps(
    bitmaps_df: DataFrame, size: Duration = WINDOW_SIZE
) -> DataFrame:
    """Roll up per-window bitmaps to unique, new and cumulative visitor counts per UTC day.

    Both window functions run after aggregation, on at most one row per day in each window partition.
    """
    daily_df = merge_bitmaps(
        bitmaps_df,
        to_utc_date(subtract_duration("window_end", size)).alias("visit_day"),
    )
    prior_days_window = (
        Window.partitionBy("word")
        .orderBy("visit_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_bits = coalesce(bit_or("bits").over(prior_days_window), lit(0))
    return (
        daily_df.withColumn("new_bits", col("bits").bitwiseAND(bitwise_not(seen_bits)))
        .groupBy("visit_day")
        .agg(count_bits().alias("cnt"), count_bits("new_bits").alias("new_cnt"))
        .withColumn("total_cnt", F.sum("new_cnt").over(Window.orderBy("visit_day")))
    )


def count_running_unique_visitors(
    behavior: DataFrame,
    size: Duration = WINDOW_SIZE,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Return each view that sets a new bit in its window's bitmap, with the running visitor count."""
    hashed_df = hash_views(behavior, bits, multiplier).withColumn(
        "window_end", window_end("event_ts", size)
    )
    first_views_df = hashed_df.groupBy("window_end", "bit_offset").agg(
        F.min("seq").alias("seq"), min_by("user_id", "seq").alias("user_id")
    )
    running_counts_df = Timeline.measure(hashed_df, ["window_end"], ARRIVAL_ORDER).scan(
        first_views_df, {"cnt": running_count()}
    )
    return running_counts_df.select("seq", "window_end", "user_id", "bit_offset", "cnt")


def build_visitor_sketches(behavior: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of visitors per category and hour."""
    return (
        filter_page_views(behavior, "user_id", "category_id")
        .groupBy("category_id", window_end("event_ts", WINDOW_SIZE))
        .agg(hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("sketch"))
    )


def estimate_unique_visitors(sketches_df: DataFrame) -> DataFrame:
    """Estimate unique visitors per category and UTC day, plus a category total with a null ``visit_day``."""
    dated_df = sketches_df.withColumn(
        "visit_day", to_utc_date(subtract_duration("window_end", WINDOW_SIZE))
    )
    grouped = dated_df.groupingSets(
        [["category_id", "visit_day"], ["category_id"]], "category_id", "visit_day"
    )
    return grouped.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"))
