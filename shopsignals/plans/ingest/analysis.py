"""Data quality checks on the input feeds: malformed lines and out-of-order events."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import seconds_between
from shopsignals.operators.timeline import ARRIVAL_ORDER, running_max, scan
from shopsignals.sources.feeds import ACCESS, LANDING_TABLE
from shopsignals.sources.parsing import (
    validate_lines,
    validate_mixed_lines,
    filter_rejected_lines,
)


def find_malformed_lines(landing_df: DataFrame, access_df: DataFrame) -> DataFrame:
    """Return the raw landing and access log lines that fail validation, with the rejection reason."""
    validated_by_table = {
        LANDING_TABLE: validate_mixed_lines(landing_df),
        ACCESS.table: validate_lines(access_df, ACCESS).withColumn(
            "feed", lit(ACCESS.name)
        ),
    }
    return _union_tables(
        {table: filter_rejected_lines(df) for table, df in validated_by_table.items()},
        "seq",
        "feed",
        "reason",
        "line",
    )


def quarantine_route() -> Column:
    """Return the output route for a rejected line. Unknown feeds share one route, as their names are arbitrary text."""
    return when(col("reason") == "unknown_feed", "unknown").otherwise(col("feed"))


def profile_feed_disorder(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact lateness statistics per log, in seconds behind the maximum event time seen so far.

    ``p99_lag`` is a good starting value for the watermark delay of the log's streaming jobs.
    """
    events_df = _union_tables(logs, "seq", "event_ts").filter(all_not_null("event_ts"))
    lag, row_count = col("lag"), col("rows")
    histogram_df = (
        scan(
            events_df,
            ["source_table"],
            ARRIVAL_ORDER,
            {"latest_ts": running_max(col("event_ts"))},
        )
        .groupBy("source_table", seconds_between("event_ts", "latest_ts").alias("lag"))
        .agg(count("*").alias("rows"))
    )
    # The histogram has one row per distinct lag in seconds, regardless of the size of the log.
    table_window = Window.partitionBy("source_table")
    reaches_p99 = (
        F.sum(row_count).over(table_window.orderBy(lag)) * 100
        >= F.sum(row_count).over(table_window) * 99
    )

    def count_rows_with_lag_over(seconds: int) -> Column:
        return F.sum(when(lag > seconds, row_count).otherwise(0))

    return (
        histogram_df.withColumn("reaches_p99", reaches_p99)
        .groupBy("source_table")
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_with_lag_over(0).alias("out_of_order"),
            count_rows_with_lag_over(3).alias("over_3s"),
            count_rows_with_lag_over(60).alias("over_60s"),
            F.min(when(col("reaches_p99"), lag)).alias("p99_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def _union_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    tagged_dfs = (
        df.select(lit(name).alias("source_table"), *columns)
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
