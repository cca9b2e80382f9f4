"""Test reports against hand-computed results, including boundary cases."""

from __future__ import annotations

from datetime import date

from shopsignals.plans.ads.analysis import ad_fraud_summary
from shopsignals.plans.ingest.analysis import profile_feed_disorder
from shopsignals.plans.items.analysis import (
    rank_hot_items_by_category,
    rank_next_viewed_items,
)
from shopsignals.plans.logins.risk import build_user_risk_profile
from shopsignals.plans.marketing.analysis import compute_channel_conversion
from shopsignals.plans.orders.analysis import order_notices, order_timeouts
from shopsignals.plans.payments.analysis import (
    build_ledger_entries,
    build_order_settlement,
    summarize_pay_channels_daily,
    find_payment_exceptions,
)
from shopsignals.plans.traffic.analysis import (
    summarize_traffic,
    compute_visitor_retention,
)
from shopsignals.sources.feeds import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
)
from tests.events import (
    behavior_event,
    click,
    create,
    events,
    login_event,
    pay_event,
    receipt,
    rows,
    view,
)

DAY, LOCAL_MIDNIGHT = 86_400, 57_600
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def test_category_share_denominator_includes_unranked_items(spark):
    views = [view(0, item=item) for item in (5, 5, 4, 3)] + [
        view(3_599, item=5, category=2),
        view(3_600, item=3),
    ]
    ranking_df = rank_hot_items_by_category(
        events(spark, BEHAVIOR, [*views, view(0, category=None)]), n=2
    )
    first_hour_rows = [
        (3_600, 1, 1, 5, 2, 0.5),
        (3_600, 1, 2, 3, 1, 0.25),
        (3_600, 2, 1, 5, 1, 1.0),
    ]
    assert rows(ranking_df) == [*first_hour_rows, (7_200, 1, 1, 3, 1, 1.0)]


def test_item_transitions_count_once_per_user_and_require_gap_under_30_minutes(spark):
    alternating_views = [view(ts, 1, item) for ts, item in enumerate((1, 1, 2, 1, 2))]
    other_user_views = [
        view(0, 2, 1),
        view(1_799, 2, 2),
        view(3_599, 2, 3),
        view(1, 3, 9),
        view(0, 3, 1),
    ]
    transitions_df = rank_next_viewed_items(
        events(spark, BEHAVIOR, alternating_views + other_user_views)
    )
    assert rows(transitions_df) == [(1, 1, 2, 2), (1, 2, 9, 1), (2, 1, 1, 1)]


def test_traffic_rollup_sums_views_and_counts_distinct_visitors(spark):
    records = [
        view(0),
        view(3_600),
        view(3_600, user=None),
        behavior_event("buy", DAY, user=2),
        behavior_event("cart", 2 * DAY),
    ]
    assert rows(summarize_traffic(events(spark, BEHAVIOR, records))) == [
        ("all", None, 3, 1, 1, 1),
        ("day", 0, 3, 1, 0, 0),
        ("day", DAY, 0, 0, 1, 1),
        ("hour", 0, 1, 1, 0, 0),
        ("hour", 3_600, 2, 1, 0, 0),
        ("hour", DAY, 0, 0, 1, 1),
    ]


def test_cohort_retention_omits_inactive_days(spark):
    views = [
        view(2 * DAY, user=1),
        view(0, user=1),
        view(DAY - 1, user=2),
        view(DAY, user=3),
        view(DAY, user=3),
    ]
    retention_df = compute_visitor_retention(events(spark, BEHAVIOR, views))
    assert rows(retention_df) == [
        (FIRST, 0, 2, 2, 1.0),
        (FIRST, 2, 1, 2, 0.5),
        (SECOND, 0, 1, 1, 1.0),
    ]


def test_conversion_counts_distinct_users_per_channel(spark):
    store_events = [
        ("a", "CLICK"),
        ("a", "PURCHASE"),
        ("a", "PURCHASE"),
        ("b", "uninstall"),
        (None, "CLICK"),
    ]
    marketing_df = events(
        spark,
        MARKETING,
        [
            *((*event, "store", DAY - 0.001) for event in store_events),
            ("a", "UNINSTALL", None, DAY),
        ],
    )
    assert rows(compute_channel_conversion(marketing_df)) == [
        (FIRST, "store", 2, 1, 1, 0, 0.5, 0.0),
        (SECOND, None, 1, 0, 0, 1, 0.0, 1.0),
    ]


def test_fraud_summary_drops_only_over_cap_clicks_from_non_null_users(spark):
    clicks = (
        [click(0, user=1)] * 3
        + [click(0, user=2)] * 2
        + [click(0, user=None)] * 3
        + [click(LOCAL_MIDNIGHT)]
    )
    summary_df = ad_fraud_summary(events(spark, AD_CLICKS, clicks), limit=2)
    assert rows(summary_df) == [
        (1, FIRST, 8, 2, 1, 7, 1, 0.125),
        (1, SECOND, 1, 1, 0, 1, 0, 0.0),
    ]


def test_risk_profile_includes_only_flagged_users(spark):
    logins_df = events(
        spark,
        LOGINS,
        [login_event("fail", ts) for ts in (0, 1, 2)]
        + [login_event("fail", ts, 3) for ts in (0, 2)],
    )
    clicks_df = events(
        spark, AD_CLICKS, [click(0, user=2)] * 101 + [click(0, user=3)] * 100
    )
    behavior_df = events(
        spark,
        BEHAVIOR,
        [view(0), view(0), behavior_event("buy", 1), view(None), view(0, user=3)],
    )
    assert rows(build_user_risk_profile(logins_df, clicks_df, behavior_df)) == [
        (1, 2, 0, 2, 1),
        (2, 0, 1, 0, 0),
    ]


def test_order_notice_reports_payment_time_or_deadline(spark):
    orders_df = events(
        spark,
        ORDERS,
        [
            create(0, 1),
            create(0, 2),
            pay_event(899, 1),
            pay_event(900, 2),
            pay_event(5, 3),
        ],
    )
    assert rows(order_notices(order_timeouts(orders_df))) == [
        (1, 1, "paid", 899, "Order 1 was paid at 2024-01-01 00:14:59 UTC"),
        (2, 2, "timeout", 900, "Order 2 timed out at 2024-01-01 00:15:00 UTC"),
    ]


def test_payment_exception_reports_first_matching_reason(spark):
    orders_df = events(
        spark, ORDERS, [pay_event(10, tx=tx) for tx in [*"abcdeffg", ""]]
    )
    receipt_times = [
        ("a", 7),
        ("b", 15),
        ("c", 6),
        ("d", 16),
        ("f", 0),
        ("f", 0),
        ("g", 99),
        ("g", 11),
        ("h", 0),
        ("i", None),
    ]
    receipts_df = events(spark, RECEIPTS, [receipt(ts, tx) for tx, ts in receipt_times])
    assert rows(
        find_payment_exceptions(build_ledger_entries(orders_df, receipts_df))
    ) == [
        ("c", "receipt_early", 1, 1, -4),
        ("d", "receipt_late", 1, 1, 6),
        ("e", "no_receipt", 1, 0, None),
        ("f", "repeated_payment", 2, 2, -10),
        ("g", "repeated_receipt", 1, 2, 1),
        ("h", "no_payment", 0, 1, None),
    ]


def test_pay_channel_lag_is_measured_from_earliest_payment(spark):
    orders_df = events(spark, ORDERS, [pay_event(50), pay_event(10)])
    receipts_df = events(
        spark,
        RECEIPTS,
        [*map(receipt, (6, 7, 15, 16)), receipt(0, tx=""), receipt(DAY, "u", None)],
    )
    assert rows(summarize_pay_channels_daily(orders_df, receipts_df)) == [
        (FIRST, "card", 5, 2, 2, 1, 1.0, 6),
        (SECOND, None, 1, 0, 0, 1, None, None),
    ]


def test_order_is_settled_by_earliest_receipt_in_match_window(spark):
    orders = [
        create(0, 1),
        create(0, 2),
        create(0, 3),
        pay_event(20, 1, "a"),
        pay_event(900, 2, "b"),
        pay_event(1, 4, "a"),
    ]
    receipts = [
        receipt(4, "a", "early"),
        receipt(6, "a"),
        receipt(5, "a", "wallet"),
        receipt(906, "b"),
    ]
    assert rows(
        build_order_settlement(
            events(spark, ORDERS, orders), events(spark, RECEIPTS, receipts)
        )
    ) == [
        (1, "paid", 0, 20, "a", True, 5, "wallet"),
        (2, "paid_late", 0, 900, "b", False, None, None),
        (3, "timeout", 0, None, None, False, None, None),
        (4, "pay_without_create", None, 1, "a", True, 4, "early"),
    ]


def test_feed_disorder_p99_excludes_top_one_percent(spark):
    timestamps = [100] * 96 + [97, 96, 40, 39, None]
    dfs_by_feed = {
        "a": events(spark, RECEIPTS, list(map(receipt, timestamps))),
        "b": events(spark, RECEIPTS, [receipt(None)]),
    }
    assert rows(profile_feed_disorder(dfs_by_feed)) == [("a", 100, 4, 3, 1, 60, 61)]
