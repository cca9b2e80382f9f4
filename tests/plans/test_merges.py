from __future__ import annotations

from pathlib import Path

import pytest

from shopsignals.plans.orders.incremental import ORDER_IDS_PER_PARTITION, OrderBook
from shopsignals.plans.orders.jobs import run_repair_order_timeouts
from shopsignals.plans.orders.repair import OutcomeStore
from shopsignals.plans.traffic.incremental import HourlyTrafficStore
from shopsignals.plans.traffic.summaries import BitmapStore, visitor_bitmaps
from shopsignals.sinks.keyed import KeyedTable
from shopsignals.sources.feeds import BEHAVIOR, ORDERS
from tests.events import create, events, pay_event, rows, view

VIEWS = [
    view(0, user=1),
    view(1, user=2),
    view(90_000, user=None),
    view(2, user=1),
    view(3, user=3),
]
EXPECTED_HOURLY_COUNTS = [(3_600, 4, 3), (93_600, 1, 0)]


def test_traffic_merge_handles_duplicate_overlapping_and_out_of_order_loads(
    spark, output
):
    log_df = events(spark, BEHAVIOR, VIEWS)
    for load_filter in ("seq >= 4", "seq <= 1", "seq <= 1", "seq <= 4"):
        HourlyTrafficStore(spark, output).merge(log_df.filter(load_filter))
    assert rows(HourlyTrafficStore(spark, output).read()) == EXPECTED_HOURLY_COUNTS


@pytest.mark.parametrize(
    "owner, step",
    [(HourlyTrafficStore, "_record_views"), (KeyedTable, "rebuild_partitions")],
)
def test_traffic_merge_can_be_retried_after_partial_failure(
    spark, output, monkeypatch, owner, step
):
    def raise_connection_error(*_):
        raise ConnectionError

    log_df = events(spark, BEHAVIOR, VIEWS)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, step, raise_connection_error)
        HourlyTrafficStore(spark, output).merge(log_df)
    HourlyTrafficStore(spark, output).merge(log_df)
    assert rows(HourlyTrafficStore(spark, output).read()) == EXPECTED_HOURLY_COUNTS


def test_stored_orders_time_out_and_are_corrected_by_late_payments(spark, output):
    other_partition_id = 5 * ORDER_IDS_PER_PARTITION
    log_df = events(
        spark,
        ORDERS,
        [
            create(0, 1),
            create(1, 2),
            create(900, other_partition_id),
            pay_event(10, 1, "b"),
            pay_event(10, 1, "a"),
        ],
    )
    order_book = OrderBook(spark, output)
    order_book.merge(log_df.filter("seq <= 2"))
    assert rows(order_book.read(), "order_id", "status") == [(1, "open"), (2, "open")]
    order_book.merge(log_df.filter("seq = 3"))
    order_book.merge(log_df.filter("seq <= 2"))
    assert rows(order_book.read(), "order_id", "status") == [
        (1, "timeout"),
        (2, "open"),
        (other_partition_id, "open"),
    ]
    order_book.merge(log_df.filter("seq = 5"))
    order_book.merge(log_df.filter("seq = 4"))
    assert rows(order_book.read().filter("order_id = 1")) == [(1, "paid", 0, 10, "b")]


def test_order_merge_prunes_partitions_without_new_events_or_due_timeouts(
    spark, output
):
    log_df = events(
        spark,
        ORDERS,
        [create(0, 1), pay_event(1, 1), create(5_000, 5 * ORDER_IDS_PER_PARTITION)],
    )
    OrderBook(spark, output).merge(log_df.filter("seq <= 2"))
    for path in Path(output, "order_book", "part=0").glob("*.parquet"):
        path.write_text("corrupted on purpose, so that reading it would fail")
    OrderBook(spark, output).merge(log_df.filter("seq = 3"))
    assert rows(spark.read.parquet(f"{output}/order_book/part=5"), "status") == [
        ("open",)
    ]


def test_repair_applies_late_events_and_is_idempotent(spark, output, tmp_path):
    records = [
        create(0, 1),
        create(1, 2),
        pay_event(20, 2),
        create(1_000, 3),
        pay_event(5, 1),
        pay_event(30, 2),
        create(9, 4),
    ]
    events(spark, ORDERS, records).write.parquet(str(tmp_path / "log"))
    for _ in range(2):
        corrections_df = run_repair_order_timeouts(spark, str(tmp_path / "log"), output)
        assert rows(corrections_df) == [
            (1, 1, 0, "timeout", None, "paid", 5),
            (7, 4, 9, None, None, "timeout", None),
        ]
    stored_outcomes = rows(
        OutcomeStore(spark, output).outcomes.read(), "create_seq", "status", "pay_ts"
    )
    assert stored_outcomes == [
        (1, "paid", 5),
        (2, "paid", 20),
        (4, "timeout", None),
        (7, "timeout", None),
    ]


def test_bitmap_store_accumulates_counts_and_is_idempotent(spark, output):
    log_df = events(spark, BEHAVIOR, VIEWS)
    store = BitmapStore(spark, output)
    for load_filter in ("seq <= 2", "seq > 2", "seq <= 2"):
        store.add(visitor_bitmaps(log_df.filter(load_filter)))
    assert rows(store.counts.read()) == [(3_600, 3)]
