"""Incrementally maintained table of hourly page views and exact unique visitor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from shopsignals.functions.filters import all_not_null
from shopsignals.functions.times import window_end
from shopsignals.plans.behavior import filter_page_views
from shopsignals.sinks.keyed import KeyedTable, time_partition
from shopsignals.workspace import cached


class SequenceConflictError(ValueError):
    """Raised when a load reuses the ``seq`` of an already counted view for a different event."""


class HourlyTrafficStore:
    """Maintains the ``hourly_traffic`` table and the two append-only tables it is derived from.

    ``hourly_visitors`` holds the distinct users per hour. ``hourly_view_ledger`` records the ``seq``
    ranges already counted for each hour and their view counts. A merge appends only missing rows to
    both and then rebuilds the affected daily partitions, so it is idempotent and safe to retry after
    a failure at any point. Loads are contiguous ``seq`` ranges; they may overlap and arrive in any
    order. The ledger also stores fingerprints of the first and last view in each range, which
    distinguish a renumbered load from a replay.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        daily_partition = time_partition("window_end", "1 day")

        def build_table(name: str, columns_ddl: str, *key_columns: str) -> KeyedTable:
            schema = f"window_end timestamp, {columns_ddl}"
            return KeyedTable(
                spark,
                f"{output}/{name}",
                schema,
                ["window_end", *key_columns],
                daily_partition,
            )

        self.hours = build_table("hourly_traffic", "views bigint, visitors bigint")
        self.visitors = build_table("hourly_visitors", "user_id bigint", "user_id")
        ledger_ddl = "first_seq bigint, last_seq bigint, first_view bigint, last_view bigint, views bigint"
        self.ledger = build_table("hourly_view_ledger", ledger_ddl, "first_seq")

    def read(self) -> DataFrame:
        return self.hours.read()

    def merge(self, load_df: DataFrame) -> None:
        """Merge a load of behavior events without rereading earlier loads."""
        fingerprint = xxhash64("seq", "user_id", "item_id", "event_ts").alias("view")
        with cached(
            filter_page_views(load_df).select(
                window_end("event_ts", "1 hour"), "seq", "user_id", fingerprint
            )
        ) as views_df:
            partitions = self.hours.partitions_of(views_df)
            if not partitions:
                return
            self._refuse_reused_positions(load_df, views_df, partitions)
            self._record_visitors(views_df, partitions)
            self._record_views(views_df, partitions)
        ledger_df = self.ledger.read_for_update(partitions)
        visitors_df = self.visitors.read_for_update(partitions)
        totals_df = (
            ledger_df.unionByName(visitors_df, allowMissingColumns=True)
            .groupBy("window_end")
            .agg(F.sum("views").alias("views"), count("user_id").alias("visitors"))
        )
        self.hours.rebuild_partitions(totals_df)

    def _refuse_reused_positions(
        self, load_df: DataFrame, views_df: DataFrame, partitions: list[int]
    ) -> None:
        boundaries = (
            struct(col(f"{bound}_seq").alias("seq"), col(f"{bound}_view").alias("view"))
            for bound in ("first", "last")
        )
        boundaries_df = self.ledger.read_for_update(partitions).select(
            inline(array(*boundaries))
        )
        expected_df = boundaries_df.filter(
            col("seq").between(*load_df.agg(F.min("seq"), F.max("seq")).first())
        )
        if conflict := expected_df.join(views_df, "view", "left_anti").first():
            raise SequenceConflictError(
                f"seq {conflict.seq} was counted as another view; ingest all loads into one folder"
            )

    def _record_visitors(self, views_df: DataFrame, partitions: list[int]) -> None:
        users_df = (
            views_df.filter(all_not_null("user_id"))
            .select("window_end", "user_id")
            .distinct()
        )
        self.visitors.append(
            users_df.join(
                self.visitors.read_for_update(partitions),
                ["window_end", "user_id"],
                "left_anti",
            )
        )

    def _record_views(self, views_df: DataFrame, partitions: list[int]) -> None:
        ledger_df = self.ledger.read_for_update(partitions).withColumnRenamed(
            "window_end", "hour"
        )
        in_range = col("seq").between(col("first_seq"), col("last_seq"))
        new_entries_df = (
            views_df.join(
                ledger_df, (col("window_end") == col("hour")) & in_range, "left_anti"
            )
            .groupBy("window_end")
            .agg(
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
                min_by("view", "seq").alias("first_view"),
                max_by("view", "seq").alias("last_view"),
                count("*").alias("views"),
            )
        )
        self.ledger.append(new_entries_df)
