"""Hourly shop activity table, updated incrementally as log files land."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.times import window_start
from shopsignals.plans.behavior import is_view
from shopsignals.plans.logins.analysis import is_failure
from shopsignals.plans.orders.analysis import is_create, is_pay
from shopsignals.sinks.keyed import KeyedTable, time_partition
from shopsignals.sources.feeds import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    ORDERS,
    RECEIPTS,
    Feed,
)
from shopsignals.streaming.landing import load_files
from shopsignals.streaming.output import StreamOutput
from shopsignals.workspace import cached

_COUNT_COLUMNS = ("views", "ad_clicks", "login_fails", "creates", "pays", "receipts")
_HOURLY_COLUMNS_DDL = ", ".join(
    f"{name} bigint" for name in ("views", "visitors", *_COUNT_COLUMNS[1:], "batch")
)


def start_landed_activity(
    landing_df: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Ingest landed files like ``stream_ingest_files`` and upsert the affected hours into ``hourly_activity``.

    ``activity_visitors`` holds the distinct users of each hour. Each hourly row stores the ID of the last batch
    applied to it, so reprocessing a batch after a restart is idempotent.
    """
    return load_files(landing_df, output, then=partial(_merge, output))


def read_activity(spark: SparkSession, output: StreamOutput) -> DataFrame:
    return (
        _get_hourly_table(spark, output, "hourly_activity", _HOURLY_COLUMNS_DDL)
        .read()
        .drop("batch")
    )


def _get_hourly_table(
    spark: SparkSession, output: StreamOutput, name: str, columns: str
) -> KeyedTable:
    schema = f"hour_start timestamp, {columns}"
    return KeyedTable(
        spark,
        output.path(name),
        schema,
        ["hour_start"],
        time_partition("hour_start", "1 day"),
    )


def _merge(
    output: StreamOutput, events: Mapping[Feed, DataFrame], batch_id: int
) -> None:
    spark = events[BEHAVIOR].sparkSession
    hour_start = window_start("event_ts", "1 hour").alias("hour_start")
    activity_table = _get_hourly_table(
        spark, output, "hourly_activity", _HOURLY_COLUMNS_DDL
    )
    visitors_table = _get_hourly_table(
        spark, output, "activity_visitors", "user_id bigint"
    )
    metric_by_feed = {
        BEHAVIOR: when(is_view(), "views"),
        AD_CLICKS: lit("ad_clicks"),
        LOGINS: when(is_failure(), "login_fails"),
        ORDERS: when(is_create(), "creates").when(is_pay(), "pays"),
        RECEIPTS: lit("receipts"),
    }
    feed_dfs = (
        events[feed].select(hour_start, metric.alias("kind"))
        for feed, metric in metric_by_feed.items()
    )
    labeled_df = reduce(lambda acc, df: acc.union(df), feed_dfs)
    count_exprs = (
        count_if(col("kind") == name).alias(f"new_{name}") for name in _COUNT_COLUMNS
    )

    with cached(labeled_df.groupBy("hour_start").agg(*count_exprs)) as increments_df:
        if not (affected_partitions := activity_table.partitions_of(increments_df)):
            return
        users_df = (
            events[BEHAVIOR].filter(is_view()).select(hour_start, "user_id").distinct()
        )
        visitors_table.append(
            users_df.join(
                visitors_table.read_for_update(affected_partitions),
                users_df.columns,
                "left_anti",
            )
        )
        visitor_counts_df = (
            visitors_table.read_for_update(affected_partitions)
            .groupBy("hour_start")
            .count()
        )
        joined_df = increments_df.join(
            activity_table.read_for_update(affected_partitions), "hour_start", "left"
        ).join(visitor_counts_df, "hour_start", "left")
        activity_table.upsert(
            joined_df.filter(coalesce("batch", lit(-1)) < batch_id).select(
                "hour_start",
                zeroifnull("count").alias("visitors"),
                *(
                    (zeroifnull(name) + col(f"new_{name}")).alias(name)
                    for name in _COUNT_COLUMNS
                ),
                lit(batch_id).cast("bigint").alias("batch"),
            )
        )
