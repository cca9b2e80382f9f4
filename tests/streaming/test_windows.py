"""Tests for windowed streaming jobs: output timing, late event handling and state eviction."""

from __future__ import annotations

import pickle
import random
from collections import Counter
from dataclasses import replace

from shopsignals.sources.feeds import ACCESS, AD_CLICKS, BEHAVIOR, MARKETING
from shopsignals.streaming.ads import start_ad_clicks_by_province
from shopsignals.streaming.items import RANKING_SCHEMA, start_hot_items
from shopsignals.streaming.marketing import start_channel_counts
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.pages import (
    start_hot_pages,
    start_hot_pages_live_reports,
    stream_hot_pages_live_reports,
)
from shopsignals.streaming.replay import backfill
from shopsignals.streaming.traffic import (
    start_page_views,
    start_unique_visitors,
    start_visitor_bitmap_upsert,
)
from tests.events import (
    behavior_event,
    click,
    events,
    sort_nulls_first,
    request_event,
    rows,
    setting,
    view,
)

SHORT_WINDOW = {"size": "15 seconds", "slide": "5 seconds"}


def test_page_view_windows_close_on_any_event_type_and_drop_late_views(live):
    job = live(start_page_views, BEHAVIOR, delay="10 seconds")
    job.deliver([view(0), view(3_599), view(3_605)])
    assert job.table("page_views") == []
    job.deliver([view(3_598), behavior_event("buy", 3_610)])
    job.repeat_last_batch()
    job.deliver([view(5)])
    assert job.table("page_views") == [(3_600, 3)]
    assert job.state_rows() == 1


def test_visitors_are_deduplicated_across_restarts(live):
    job = live(start_unique_visitors, BEHAVIOR)
    job.deliver([view(0, user=1), view(1, user=2)])
    job.deliver([view(2, user=1), view(3, user=None), view(3_601, user=1)])
    assert job.table("unique_visitors") == [(3_600, 2)]
    assert job.state_rows() == 1


def test_bitmap_counts_update_while_window_is_open(live):
    job = live(start_visitor_bitmap_upsert, BEHAVIOR)
    job.deliver([view(0, user=1), view(1, user=2)])
    assert job.table("live_visitor_counts", "window_end", "cnt") == [(3_600, 2)]
    job.deliver([view(0, user=1), view(1, user=3)])
    job.repeat_last_batch()
    job.deliver([view(3_601, user=1)])
    assert job.table("live_visitor_counts", "window_end", "cnt") == [
        (3_600, 3),
        (7_200, 1),
    ]
    assert job.state_rows() == 1


def test_bitmap_uses_one_state_row_per_64_bit_word(live):
    job = live(start_visitor_bitmap_upsert, BEHAVIOR, bits=64)
    job.deliver([view(0, user) for user in range(2_000)])
    assert job.table("live_visitor_counts", "cnt") == [(64,)] and job.state_rows() == 1


def test_late_click_counts_only_in_open_windows(live):
    job = live(start_ad_clicks_by_province, AD_CLICKS, **SHORT_WINDOW)
    job.deliver([click(1), click(2, province=None), click(6)])
    assert job.table("ad_clicks_by_province") == [(5, None, 1), (5, "north", 1)]
    job.deliver([click(0), click(100, province="south")])
    job.repeat_last_batch()
    job.deliver([click(3)])
    null_province_rows = [(end, None, 1) for end in (5, 10, 15)]
    north_rows = [(5, "north", 1), (10, "north", 3), (15, "north", 3), (20, "north", 1)]
    assert job.table("ad_clicks_by_province") == sort_nulls_first(
        null_province_rows + north_rows
    )
    assert job.state_rows() == 1


def test_far_future_click_does_not_fail_batch_or_advance_watermark(live):
    job = live(start_ad_clicks_by_province, AD_CLICKS, **SHORT_WINDOW)
    job.deliver([click(1), click(200_000_000_000)])
    job.deliver([click(2), click(16)])
    assert job.table("ad_clicks_by_province") == [
        (end, "north", 2) for end in (5, 10, 15)
    ]


def test_uninstalls_advance_watermark_but_are_not_counted(live):
    job = live(start_channel_counts, MARKETING, delay="0 seconds", **SHORT_WINDOW)
    job.deliver([("u", "CLICK", "store", 4.999), ("u", "UNINSTALL", "store", 10)])
    assert job.table("channel_counts") == [
        (-10, 5, "store", "CLICK", 1),
        (-5, 10, "store", "CLICK", 1),
    ]


def test_hot_items_are_emitted_once_and_expired_views_are_evicted(live):
    job = live(start_hot_items, BEHAVIOR, n=1, **SHORT_WINDOW)
    job.deliver([view(1, item=7), view(6, item=8)])
    job.deliver([view(2, item=8), view(31, item=9)])
    job.repeat_last_batch()
    job.options["delay"] = "10 seconds"
    job.deliver([view(12, item=7), view(36, item=9)])
    assert job.table("hot_items", "window_end", "item_id", "cnt") == [
        (5, 7, 1),
        (10, 8, 2),
        (15, 8, 2),
        (20, 8, 1),
    ]
    assert job.state_rows() == 4
    assert [
        item_count
        for shard in job.shards()
        for item_count in zip(shard["name"], shard["cnt"])
    ] == [(9, 1), (9, 1)]


def test_state_is_not_duplicated_across_overlapping_windows(live):
    job = live(start_hot_items, BEHAVIOR)
    job.deliver([view(second, item=item) for item in range(200) for second in (1, 2)])
    assert job.state_rows() == job.output.shards(job.spark, "hot_items").count
    assert sum(map(len, job.shards())) == 200 and job.held("cnt") == {2}


def test_late_views_of_new_items_do_not_reopen_closed_windows(live):
    job = live(start_hot_items, BEHAVIOR, n=1, **SHORT_WINDOW)
    job.deliver([behavior_event("buy", 11)])
    job.deliver(
        [*(view(1, item=item) for item in range(20)), behavior_event("buy", 60)]
    )
    assert job.table("hot_items", "window_end", "item_id", "cnt") == [(15, 0, 1)]
    assert job.held("name") == set()


def test_hot_items_with_ties_and_large_ids_match_reference_ranking(
    spark, tmp_path, output
):
    rng = random.Random(1)
    input_path = str(tmp_path / "log")
    sink = StreamOutput(output)
    views = [
        (i // 30 + rng.randrange(20), 2**62 + rng.randrange(400)) for i in range(3_000)
    ]
    events(
        spark, BEHAVIOR, [view(time, item=item) for time, item in views]
    ).write.parquet(input_path)
    backfill(
        spark,
        start_hot_items,
        {BEHAVIOR: input_path},
        sink,
        loads=3,
        size="17 seconds",
        slide="5 seconds",
        n=2,
    )
    expected = []
    for end in range(2, 140, 5):
        counts = Counter(item for time, item in views if end - 17 <= time < end)
        top_items = sorted(counts, key=lambda item: (-counts[item], item))[:2]
        expected += [
            (end, rank, item, counts[item]) for rank, item in enumerate(top_items, 1)
        ]
    assert rows(sink.read(spark, "hot_items", RANKING_SCHEMA)) == sort_nulls_first(
        expected
    )


def test_late_requests_update_ranking_within_allowed_lateness(live):
    job = live(start_hot_pages, ACCESS, size="5 seconds", n=1, lateness="10 seconds")
    job.deliver([request_event(0, "/a"), request_event(15, method="POST")])
    assert job.table("hot_pages", "window_end", "url", "cnt") == [(5, "/a", 1)]
    job.deliver(
        [
            request_event(1, "/b"),
            request_event(2, "/b"),
            request_event(16, method="POST"),
            request_event(3, "/a"),
        ]
    )
    job.repeat_last_batch()
    assert job.table("hot_pages", "window_end", "url", "cnt") == [(5, "/b", 2)]
    assert job.table("late_requests", "seq", "url") == [(6, "/a")]
    assert job.held("name") == set()


def test_late_request_detection_is_distributed_across_tasks(spark, live):
    job = live(start_hot_pages, ACCESS, size="5 seconds")
    # Simulate a large batch, where Spark learns that there are few late requests only after the shuffle.
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "10m"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        job.deliver(
            [request_event(1_000), *(request_event(second) for second in range(100))]
        )
    assert job.table("late_requests", "seq") == [(seq,) for seq in range(2, 102)]
    counts_by_task = (
        spark.read.parquet(job.output.path("late_requests"))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(count for _, count in rows(counts_by_task)) < 70


def test_ranking_is_emitted_and_echoed_once_with_long_delay_and_zero_lateness(
    live, capsys
):
    job = live(
        start_hot_pages,
        ACCESS,
        size="5 seconds",
        n=1,
        delay="1 minute",
        lateness="0 seconds",
    )
    job.output = replace(job.output, echo=True)
    job.deliver(
        [
            request_event(0, "/b"),
            request_event(64),
            request_event(1, "/a"),
            request_event(65),
            request_event(2, "/b"),
        ]
    )
    assert job.table("hot_pages", "window_end", "url", "cnt") == [(5, "/a", 1)]
    assert (
        job.table("late_requests", "seq") == [(5,)]
        and capsys.readouterr().out.count("|hot_pages|") == 1
    )


def test_reports_are_printed_on_window_close_and_revision(live, capsys):
    job = live(start_hot_pages_live_reports, ACCESS, size="5 seconds", n=1)
    job.deliver([request_event(0, "/b"), request_event(6, "/c")])
    job.deliver([request_event(1, "/a")])
    template = "Window end: 2024-01-01 00:00:05.0\nNO1:url = {}\tviews = 1\n========================\n\n"
    assert (
        capsys.readouterr().out
        == f"[closed] {template.format('/b')}[revised] {template.format('/a')}"
    )


def test_all_reports_are_printed_in_order_from_compact_driver_payload(
    spark, live, capsys, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    fetched_rows = []
    original_to_local_iterator = dataframe_cls.toLocalIterator

    def spy_to_local_iterator(self, **kwargs):
        for row in original_to_local_iterator(self, **kwargs):
            fetched_rows.append(tuple(row))
            yield row

    monkeypatch.setattr(dataframe_cls, "toLocalIterator", spy_to_local_iterator)
    job = live(start_hot_pages_live_reports, ACCESS, size="5 seconds", n=1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 300):
        job.deliver(
            [
                request_event(0, "/é%s"),
                request_event(6),
                *[request_event(1, "/é%s")] * 999,
            ]
        )
    template = "[{}] Window end: 2024-01-01 00:00:05.0\nNO1:url = /é%s\tviews = {}\n========================\n\n"
    stdout = capsys.readouterr().out
    assert stdout == "".join(
        template.format("revised" if views > 1 else "closed", views)
        for views in range(1, 1_001)
    )
    assert fetched_rows and len(pickle.dumps(fetched_rows)) < len(stdout) / 10
