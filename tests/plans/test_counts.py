"""Boundary tests for windows, rankings and late events."""

from __future__ import annotations

from datetime import date

import pytest

from shopsignals.plans.items import analysis as items
from shopsignals.plans.marketing import analysis as marketing
from shopsignals.plans.pages import analysis as pages
from shopsignals.plans.shoppers import analysis as shoppers
from shopsignals.plans.traffic import analysis as traffic
from shopsignals.plans.traffic import summaries
from shopsignals.sources.feeds import ACCESS, BEHAVIOR, MARKETING
from tests.events import behavior_event, events, request_event, rows, view

# Two user IDs that hash to the same bit offset.
COLLIDING_USER_IDS = (18_221_725, 83_967_803)
COLLISION_BIT = 474_497_692


def test_hot_items_ranks_view_in_twelve_windows_and_breaks_ties_by_lowest_id(spark):
    ranking_df = items.hot_items(
        events(spark, BEHAVIOR, [view(0, item=item) for item in (6, 5, 4, 3, 2, 1)])
    )
    assert rows(ranking_df) == [
        (end, item, item, 1) for end in range(300, 3_601, 300) for item in range(1, 6)
    ]


def test_empty_window_ends_hot_item_streak(spark):
    ranking_df = items.hot_items(
        events(spark, BEHAVIOR, [view(0), view(3_600), view(7_500)])
    )
    assert rows(items.find_hot_item_streaks(ranking_df)) == [
        (1, 300, 7_200, 24, 1, 1),
        (1, 7_800, 11_100, 12, 1, 1),
    ]


@pytest.mark.parametrize(
    "latest, counted_in, late", [(660, [(600,)], []), (661, [], [(2,)])]
)
def test_allowed_lateness_boundary(spark, latest, counted_in, late):
    watermarked_df = pages.add_arrival_watermark(
        events(spark, ACCESS, [request_event(latest, method="POST"), request_event(0)])
    )
    assert (
        rows(pages.rank_hot_pages_with_lateness(watermarked_df), "window_end")
        == counted_in
    )
    assert (
        rows(pages.compute_page_count_revisions(watermarked_df), "window_end")
        == counted_in
    )
    assert rows(pages.late_requests(watermarked_df), "seq") == late


def test_hourly_window_includes_start_and_excludes_end(spark):
    records = [
        view(0),
        view(3_599),
        view(3_600),
        view(1, user=None),
        behavior_event("PV", 1),
        view(None),
    ]
    behavior_df = events(spark, BEHAVIOR, records)
    assert rows(traffic.page_views(behavior_df)) == [(3_600, 3), (7_200, 1)]
    assert rows(traffic.unique_visitors(behavior_df)) == [(3_600, 1), (7_200, 1)]
    assert rows(traffic.count_page_views_with_late_drops(behavior_df)) == [
        (3_600, 2, 1),
        (7_200, 1, 0),
    ]


def test_bitmap_counts_users_with_hash_collision_once(spark):
    behavior_df = events(
        spark,
        BEHAVIOR,
        [
            view(0, user=COLLIDING_USER_IDS[0]),
            view(1, user=COLLIDING_USER_IDS[1]),
            view(86_400, user=COLLIDING_USER_IDS[1]),
        ],
    )
    assert rows(traffic.unique_visitors(behavior_df), "cnt") == [(1,), (2,)]
    assert rows(
        summaries.count_running_unique_visitors(behavior_df), "seq", "bit_offset"
    ) == [(1, COLLISION_BIT), (3, COLLISION_BIT)]
    assert rows(
        summaries.roll_up_visitor_bitmaps(summaries.visitor_bitmaps(behavior_df))
    ) == [
        (date(2024, 1, 1), 1, 1, 1),
        (date(2024, 1, 2), 1, 0, 1),
    ]


def test_channel_counts_uninstall_filter_is_case_sensitive(spark):
    records = [
        ("u", behavior, None, 0)
        for behavior in ("CLICK", "UNINSTALL", "uninstall", None)
    ]
    counts_df = marketing.channel_counts(events(spark, MARKETING, records))
    totals_df = counts_df.groupBy("channel", "behavior").sum("cnt")
    assert rows(totals_df) == [(None, "CLICK", 17_280), (None, "uninstall", 17_280)]


def test_session_ends_after_30_minutes_of_inactivity(spark):
    behavior_df = events(
        spark,
        BEHAVIOR,
        [
            view(0),
            behavior_event("buy", 1_799, item=None),
            view(3_599),
            behavior_event(None, 3_599, item=2),
        ],
    )
    assert rows(shoppers.visitor_sessions(behavior_df)) == [
        (1, 0, 1_799, 2, 1, 1, 1),
        (1, 3_599, 3_599, 2, 1, 0, 2),
    ]


def test_purchase_funnel_requires_steps_in_order(spark):
    steps_by_item = {
        1: ["pv", "cart", "fav", "buy"],
        2: ["pv", "buy", "cart"],
        3: ["cart", "pv", "buy"],
        4: ["cart", "buy"],
    }
    records = [
        behavior_event(step, 0, item=item)
        for item, steps in steps_by_item.items()
        for step in steps
    ]
    assert rows(shoppers.purchase_funnel(events(spark, BEHAVIOR, records))) == [
        (1, 3, 2, 1)
    ]


def test_cart_is_abandoned_when_purchase_is_exactly_one_hour_later(spark):
    behavior_df = events(
        spark,
        BEHAVIOR,
        [
            behavior_event("cart", 0),
            behavior_event("cart", 1),
            behavior_event("buy", 3_600),
            behavior_event("cart", 3_600),
        ],
    )
    assert rows(shoppers.abandoned_carts(behavior_df), "seq", "late_buy_ts") == [
        (1, 3_600),
        (4, None),
    ]
