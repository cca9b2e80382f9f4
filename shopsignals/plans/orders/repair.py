"""Persist order outcomes and correct them with late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from shopsignals.functions.times import Duration, floor_div
from shopsignals.operators.joins import lookup_join
from shopsignals.plans.orders.analysis import (
    TIMEOUTS_SCHEMA,
    PAYMENT_TIMEOUT,
    filter_create_and_pay_events,
    order_timeouts,
)
from shopsignals.plans.orders.incremental import ORDER_IDS_PER_PARTITION, NUM_PARTITIONS
from shopsignals.sinks.keyed import KeyedTable
from shopsignals.workspace import materialize

_CORRECTIONS_SCHEMA = (
    "create_seq bigint, order_id bigint, create_ts timestamp, "
    "old_status string, old_pay_ts timestamp, status string, pay_ts timestamp"
)


class OutcomeStore:
    """Manages the ``stored_order_timeouts`` and ``order_corrections`` tables, both keyed by ``create_seq``."""

    def __init__(
        self, spark: SparkSession, output: str, within: Duration = PAYMENT_TIMEOUT
    ) -> None:
        partition_expr = pmod(
            floor_div(col("create_seq"), ORDER_IDS_PER_PARTITION), lit(NUM_PARTITIONS)
        )
        key_columns, self._within = ["create_seq"], within
        self.outcomes = KeyedTable(
            spark,
            f"{output}/stored_order_timeouts",
            TIMEOUTS_SCHEMA,
            key_columns,
            partition_expr,
        )
        self.corrections = KeyedTable(
            spark,
            f"{output}/order_corrections",
            _CORRECTIONS_SCHEMA,
            key_columns,
            partition_expr,
        )

    def record(self, on_time_events: DataFrame) -> None:
        """Compute outcomes from on-time events and append those whose ``create_seq`` is not yet stored."""
        outcomes = order_timeouts(on_time_events, self._within)
        self.outcomes.append(
            outcomes.join(self.outcomes.read_for_update(), "create_seq", "left_anti")
        )

    def repair(self, on_time_events: DataFrame, late_events: DataFrame) -> None:
        """Recompute the outcomes of orders with late events and upsert the changed rows.

        Corrections are written before outcomes, so a repair that fails between the two writes is safe to retry.
        The operation is idempotent: rerunning a completed repair changes nothing.
        """
        affected_order_ids = (
            filter_create_and_pay_events(late_events).select("order_id").distinct()
        )
        events = materialize(
            lookup_join(
                on_time_events.unionByName(late_events),
                affected_order_ids,
                ["order_id"],
                "left_semi",
            ),
            "late-orders",
        )
        new_outcomes = order_timeouts(events, self._within)
        stored_outcomes = self.outcomes.read_for_update(
            self.outcomes.partitions_of(new_outcomes)
        )
        old_outcomes = stored_outcomes.select(
            "create_seq",
            col("status").alias("old_status"),
            col("pay_ts").alias("old_pay_ts"),
        )
        is_unchanged = col("status").eqNullSafe(col("old_status")) & col(
            "pay_ts"
        ).eqNullSafe(col("old_pay_ts"))
        changed_outcomes = materialize(
            new_outcomes.join(old_outcomes, "create_seq", "left").filter(~is_unchanged),
            "order-corrections",
        )
        self.corrections.upsert(changed_outcomes.drop("deadline_ts"))
        self.outcomes.upsert(changed_outcomes.select(new_outcomes.columns))
