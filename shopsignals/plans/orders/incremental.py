"""An incrementally updated table of each order's current status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_micros, when

from shopsignals.functions.times import (
    Duration,
    floor_div,
    timestamp_literal,
    subtract_duration,
)
from shopsignals.plans.orders.analysis import (
    PAYMENT_TIMEOUT,
    filter_create_and_pay_events,
    aggregate_order_facts,
    derive_final_status,
    extract_order_facts,
)
from shopsignals.sinks.keyed import KeyedTable
from shopsignals.sinks.tables import read_table
from shopsignals.workspace import cached

# Consecutive IDs share a partition, so a batch of recent orders rewrites only a few partitions.
# Widely scattered IDs wrap around, which bounds the partition count.
ORDER_IDS_PER_PARTITION = 2**22
NUM_PARTITIONS = 1_024

_ORDER_BOOK_SCHEMA = "order_id bigint, status string, create_ts timestamp, pay_ts timestamp, pay_seq bigint, tx_id string"


class OrderBook:
    """Maintains the ``order_book`` table, where an unpaid order is ``open`` until the watermark reaches its deadline.

    Order timestamps only decrease and the watermark (the maximum event time seen) only increases, so batches may be
    replayed, overlap or arrive in any order, and an interrupted merge can be rerun. ``order_book_waits`` tracks each
    partition's oldest open order, so a merge reads only the partitions that the batch touches or that have overdue orders.
    """

    def __init__(
        self, spark: SparkSession, output: str, within: Duration = PAYMENT_TIMEOUT
    ) -> None:
        partition_expr = pmod(
            floor_div(col("order_id"), ORDER_IDS_PER_PARTITION), lit(NUM_PARTITIONS)
        )
        self.orders = KeyedTable(
            spark,
            f"{output}/order_book",
            _ORDER_BOOK_SCHEMA,
            ["order_id"],
            partition_expr,
        )
        self._waits = KeyedTable(
            spark,
            f"{output}/order_book_waits",
            "number bigint, create_ts timestamp",
            ["number"],
            lit(0),
        )
        self._clock_path = f"{output}/order_book_clock"
        self._within = within

    def read(self) -> DataFrame:
        return self.orders.read().drop("pay_seq")

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the orders in a batch of events and time out any stored open orders that are now overdue."""
        with cached(filter_create_and_pay_events(batch_df)) as events_df:
            is_overdue = col("create_ts") <= subtract_duration(
                timestamp_literal(self._advance_clock(events_df)), self._within
            )
            overdue_partitions = [
                row.number
                for row in self._waits.read_for_update()
                .filter(is_overdue)
                .select("number")
                .collect()
            ]
            if not (
                partitions := sorted(
                    {*overdue_partitions, *self.orders.partitions_of(events_df)}
                )
            ):
                return
            facts_df = aggregate_order_facts(
                self.orders.read_for_update(partitions)
                .drop("status")
                .unionByName(extract_order_facts(events_df))
            )
            status = when(col("pay_ts").isNull() & ~is_overdue, "open").otherwise(
                derive_final_status(self._within)
            )
            self.orders.replace_partitions(facts_df.withColumn("status", status))
        oldest_open_ts = F.min(when(col("status") == "open", col("create_ts"))).alias(
            "create_ts"
        )
        updated_stats_df = (
            self.orders.read_for_update(partitions)
            .groupBy(self.orders.partition.alias("number"))
            .agg(oldest_open_ts)
        )
        unchanged_stats_df = self._waits.read_for_update().filter(
            ~col("number").isin(partitions)
        )
        self._waits.replace_partitions(unchanged_stats_df.unionByName(updated_stats_df))

    def _advance_clock(self, events_df: DataFrame) -> int | None:
        """Record the batch's maximum event time and return the watermark across all batches, in epoch microseconds."""
        events_df.agg(F.max(unix_micros("event_ts")).alias("latest")).write.parquet(
            self._clock_path, mode="append"
        )
        return (
            read_table(events_df.sparkSession, self._clock_path, "latest bigint")
            .agg(F.max("latest"))
            .first()[0]
        )
