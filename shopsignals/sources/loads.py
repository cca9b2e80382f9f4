"""Split a stored log into consecutive incremental loads for a backfill."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from shopsignals.sources.feeds import Feed
from shopsignals.sources.readers import detect_layout, read_events
from shopsignals.workspace import materialize

BACKFILL_LOADS = 3

_MAX_FULL_SCANS = 4


def split_into_loads(log_df: DataFrame, num_loads: int) -> tuple[list[DataFrame], int]:
    """Return up to ``num_loads`` consecutive ``seq`` ranges of roughly equal size, and the total row count."""
    if num_loads < 1:
        raise ValueError(f"a log needs at least one load, got {num_loads}")
    if num_loads > _MAX_FULL_SCANS:
        # Files may not be in arrival order. Range-partitioning once lets each load skip the other loads' files.
        log_df = materialize(log_df.repartitionByRange("seq"), "ordered-log")
    quantiles = [(index + 1) / num_loads for index in range(num_loads)]
    row_count, upper_bounds = log_df.agg(
        count("*"), percentile_approx("seq", quantiles, 100 * num_loads)
    ).first()
    split_points = sorted(set(upper_bounds or ()))[:-1]
    load_dfs = []
    for lower_bound, upper_bound in pairwise([None, *split_points, None]):
        load_df = (
            log_df if lower_bound is None else log_df.filter(col("seq") > lower_bound)
        )
        load_dfs.append(
            load_df
            if upper_bound is None
            else load_df.filter(col("seq") <= upper_bound)
        )
    return load_dfs, row_count


def read_loads(
    spark: SparkSession, feed: Feed, source: str, num_loads: int
) -> list[DataFrame]:
    """Read a table's events and split them into loads for an incremental merge.

    Text sources are rejected: their lines are renumbered on every read, so a merge could not
    distinguish a new load from one it has already processed.
    """
    layout = detect_layout(spark, feed, source)
    if layout == "text":
        raise ValueError(
            f"{source} holds text files; a merge needs a table with the log's own seq"
        )
    events_df = read_events(spark, feed, source, layout)
    return [events_df] if num_loads == 1 else split_into_loads(events_df, num_loads)[0]
