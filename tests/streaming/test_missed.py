"""Tests for ``keep_late``: every event is either counted in its first window or written to the job's late table."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from shopsignals.sources.feeds import AD_CLICKS, BEHAVIOR, MARKETING, ORDERS, RECEIPTS
from shopsignals.streaming.ads import start_ad_clicks_by_province
from shopsignals.streaming.items import start_hot_items
from shopsignals.streaming.marketing import start_channel_counts
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.payments import start_match_payments
from shopsignals.streaming.replay import backfill
from shopsignals.streaming.traffic import (
    start_page_views,
    start_unique_visitors,
    start_visitor_bitmap_upsert,
)
from tests.events import (
    behavior_event,
    click,
    create,
    events,
    pay_event,
    receipt,
    rows,
    view,
)

SHORT_WINDOW = {"size": "15 seconds", "slide": "5 seconds"}


@pytest.fixture
def keeping(live):
    def make_job(*args, **options):
        job = live(*args, delay="0 seconds", **options)
        job.output = replace(job.output, keep_late=True)
        return job

    return make_job


@pytest.mark.parametrize(
    "start, table",
    [
        (start_page_views, "page_views"),
        (start_unique_visitors, "unique_visitors"),
        (start_visitor_bitmap_upsert, "live_visitor_counts"),
    ],
)
def test_only_views_in_closed_windows_are_late(keeping, start, table):
    job = keeping(start, BEHAVIOR)
    job.deliver([view(0), behavior_event("buy", 3_700)])
    job.deliver(
        [
            view(3_599, user=2),
            behavior_event("buy", 5),
            view(None),
            view(3_600, user=3),
            behavior_event("buy", 7_200),
        ]
    )
    assert job.table(table, "window_end", "cnt") == [(3_600, 1), (7_200, 1)]
    assert job.table(f"{table}_late", "seq", "user_id", "event_ts") == [(3, 2, 3_599)]
    assert len(job.queries[0].lastProgress.sources) == 1


@pytest.mark.parametrize(
    "start, feed, table, event",
    [
        (start_hot_items, BEHAVIOR, "hot_items", view),
        (start_ad_clicks_by_province, AD_CLICKS, "ad_clicks_by_province", click),
        (
            start_channel_counts,
            MARKETING,
            "channel_counts",
            lambda time: ("u", "CLICK", "store", time),
        ),
    ],
)
def test_event_late_for_one_sliding_window_is_written_to_late_table_once(
    keeping, start, feed, table, event
):
    job = keeping(start, feed, **SHORT_WINDOW)
    job.deliver([event(1), event(5)])
    job.deliver([event(4), event(5)])
    job.repeat_last_batch()
    job.deliver([event(10)])
    assert job.table(table, "window_end", "cnt") == [(5, 1), (10, 4)]
    assert job.table(f"{table}_late", "seq") == [(3,)]


def test_late_payments_and_receipts_are_written_to_separate_tables(keeping):
    job = keeping(start_match_payments, ORDERS, RECEIPTS)
    job.deliver([pay_event(100)], [receipt(100)])
    job.deliver(
        [pay_event(99), create(0), pay_event(101)], [receipt(100), receipt(102)]
    )
    assert job.table("payment_matches", "pay_seq", "receipt_seq") == [
        (1, 1),
        (1, 3),
        (4, 1),
        (4, 3),
    ]
    assert job.table("payment_matches_late_pays", "seq") == [(2,)]
    assert job.table("payment_matches_late_receipts", "seq") == [(2,)]


def test_counted_and_late_views_sum_to_input_across_back_to_back_batches(
    spark, tmp_path, output
):
    rng = random.Random(1)
    input_path = str(tmp_path / "log")
    events(
        spark, BEHAVIOR, [view(time - rng.randrange(300)) for time in range(400)]
    ).write.parquet(input_path)
    sink = StreamOutput(output, keep_late=True)
    backfill(
        spark,
        start_page_views,
        {BEHAVIOR: input_path},
        sink,
        loads=4,
        fit_delay=False,
        size="5 seconds",
    )
    on_time_count = sum(
        count for (count,) in rows(sink.read(spark, "page_views", "cnt bigint"))
    )
    late_count = sink.read(spark, "page_views_late", "seq bigint").count()
    assert late_count > 0 and on_time_count + late_count == 400


def test_enabling_keep_late_on_existing_checkpoint_fails(live):
    job = live(start_page_views, BEHAVIOR)
    job.deliver([view(0)])
    job.output = replace(job.output, keep_late=True)
    with pytest.raises(StreamingQueryException, match="sources in the checkpoint"):
        job.deliver([view(1)])
