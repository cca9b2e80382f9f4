"""Boundary tests for the click cap, login detectors, order deadlines and payment match windows."""

from __future__ import annotations

from shopsignals.plans.ads import analysis as ads
from shopsignals.plans.logins import analysis as logins
from shopsignals.plans.orders import analysis as orders
from shopsignals.plans.payments import analysis as payments
from shopsignals.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS, ORDERS, RECEIPTS
from tests.events import (
    behavior_event,
    click,
    create,
    events,
    login_event,
    pay_event,
    receipt,
    rows,
)


def test_click_cap_warns_only_on_first_click_over_limit(spark):
    records = [click(0, user) for user in (100, 101, 102) for _ in range(user)] + [
        click(0, None)
    ] * 102
    capped_df = ads.cap_clicks(events(spark, AD_CLICKS, records))
    assert rows(capped_df.groupBy("user_id", "status").count()) == [
        (None, "passed", 102),
        (100, "passed", 100),
        (101, "passed", 100),
        (101, "warned", 1),
        (102, "blocked", 1),
        (102, "passed", 100),
        (102, "warned", 1),
    ]
    assert rows(ads.build_cap_warnings(capped_df), "user_id", "seq") == [
        (101, 201),
        (102, 302),
    ]


def test_click_cap_is_per_ad_and_resets_at_local_midnight(spark):
    clicks_df = events(
        spark, AD_CLICKS, [click(57_599), click(57_600), click(57_600, ad=2)]
    )
    assert rows(ads.cap_clicks(clicks_df, limit=1), "status") == [("passed",)] * 3
    assert rows(
        ads.cap_clicks(clicks_df, limit=1, day_zone="UTC").filter("status = 'warned'"),
        "seq",
    ) == [(2,)]


def test_purchase_is_attributed_to_last_passed_click_within_24_hours(spark):
    clicks_df = events(
        spark, AD_CLICKS, [click(0, ad=1), click(0, ad=2), click(5, ad=1)]
    )
    purchases_df = events(
        spark, BEHAVIOR, [behavior_event("buy", ts) for ts in (-1, 0, 86_399, 86_400)]
    )
    attributed_df = ads.ad_click_attribution(purchases_df, clicks_df, limit=1)
    assert rows(attributed_df, "buy_ts", "click_seq") == [
        (-1, None),
        (0, 2),
        (86_399, 2),
        (86_400, None),
    ]


def test_login_burst_pair_and_pattern_detectors_differ_on_edge_cases(spark):
    attempts_by_user = {
        1: [("fail", 0), ("fail", 1), ("fail", 2)],
        2: [("fail", 0), ("fail", 2)],
        3: [("fail", 0), ("fail", 1), (None, 2)],
        4: [("fail", 10), ("fail", 0)],
        5: [("fail", 0), ("success", 2), ("fail", 1)],
        6: [("fail", 0), ("FAIL", 0), ("fail", 0)],
    }
    logins_df = events(
        spark,
        LOGINS,
        [
            login_event(event_type, ts, user)
            for user, attempts in attempts_by_user.items()
            for event_type, ts in attempts
        ],
    )
    assert rows(logins.login_fail_bursts(logins_df), "user_id", "fail_count") == [
        (1, 3),
        (2, 2),
    ]
    assert rows(
        logins.login_fail_bursts(logins_df, "10 seconds", min_fails=3), "user_id"
    ) == [(1,)]
    assert rows(logins.login_fail_pairs(logins_df), "user_id") == [
        (1,),
        (1,),
        (3,),
        (4,),
    ]
    assert rows(logins.login_fail_pattern(logins_df), "user_id") == [
        (1,),
        (1,),
        (3,),
        (5,),
    ]


def test_login_success_after_failures_is_detected_with_new_ip_flag(spark):
    failures = [login_event("fail", 0, user) for user in (1, 2, 3, 4) for _ in range(3)]
    successes = [
        login_event("success", 59, 1),
        login_event("success", 60, 2),
        login_event("success", 1, 3, ip=None),
    ]
    logins_df = events(
        spark,
        LOGINS,
        [
            login_event("success", -9, 4),
            *failures,
            *successes,
            login_event("success", 1, 4),
        ],
    )
    assert rows(
        logins.detect_login_success_after_failures(logins_df), "user_id", "new_ip"
    ) == [(1, True), (3, None), (4, False)]


def test_abuse_rings_link_users_transitively_by_failed_login_ips_only(spark):
    user_ip_pairs = [
        (5, "a"),
        (4, "a"),
        (4, "b"),
        (3, "b"),
        (3, "b"),
        (3, "c"),
        (9, "c"),
        (7, "d"),
        (7, ""),
        (5, ""),
        (8, None),
    ]
    logins_df = events(
        spark,
        LOGINS,
        [login_event("fail", None, user, ip) for user, ip in user_ip_pairs]
        + [login_event("success", 0, 7, "a")],
    )
    rings = rows(logins.detect_login_abuse_rings(logins_df))
    assert rings == [
        (3, 3, 4, 3),
        (4, 3, 4, 3),
        (5, 3, 4, 3),
        (7, 7, 1, 1),
        (9, 3, 4, 3),
    ]


def test_payment_deadline_is_exclusive(spark):
    records = [
        create(0, 1),
        pay_event(899, 1),
        create(0, 2),
        pay_event(900, 2),
        create(0, 3),
        pay_event(0, 4),
        pay_event(0, 5),
        create(0, 5),
    ]
    orders_df = events(spark, ORDERS, records)
    timeout_statuses = dict(
        rows(orders.order_timeouts(orders_df), "order_id", "status")
    )
    assert timeout_statuses == {1: "paid", 2: "timeout", 3: "timeout", 5: "timeout"}
    expected_statuses = {
        1: "paid",
        2: "paid_late",
        3: "timeout",
        4: "pay_without_create",
        5: "paid",
    }
    assert (
        dict(rows(orders.order_status(orders_df), "order_id", "status"))
        == expected_statuses
    )
    assert (
        dict(rows(orders.order_outcomes(orders_df), "order_id", "status"))
        == expected_statuses
    )


def test_open_order_backlog_includes_creation_time_and_excludes_close_time(spark):
    orders_df = events(
        spark,
        ORDERS,
        [
            create(0, 1),
            pay_event(120, 1),
            create(1, 2),
            create(60, 3),
            pay_event(60, 3),
            pay_event(0, 4),
        ],
    )
    assert rows(orders.compute_open_order_backlog(orders_df)) == [
        (0, 1),
        (60, 2),
        *((minute, 1) for minute in range(120, 901, 60)),
    ]


def test_payment_match_window_bounds_are_inclusive(spark):
    lags = [-16, -15, -4, -3, 5, 6]
    payments_df = events(spark, ORDERS, [pay_event(0, tx=str(lag)) for lag in lags])
    receipts_df = events(spark, RECEIPTS, [receipt(lag, tx=str(lag)) for lag in lags])
    ledger_df = payments.build_ledger_entries(payments_df, receipts_df)

    def get_matched_lags(result_df) -> list[float]:
        return [
            lag
            for (lag,) in rows(
                result_df.dropna(subset=["pay_seq", "receipt_seq"]), "receipt_ts"
            )
        ]

    assert get_matched_lags(payments.match_payments(payments_df, receipts_df)) == [
        -15,
        -4,
        -3,
        5,
    ]
    assert get_matched_lags(payments.reconcile_payments(ledger_df)) == [-3, 5]
    assert get_matched_lags(payments.reconcile_payments_fifo(ledger_df)) == [-3, 5]
    assert get_matched_lags(payments.reconcile_payments_by_key(ledger_df)) == lags


def test_reconciliation_reports_each_ledger_entry_exactly_once(spark):
    payments_df = events(
        spark,
        ORDERS,
        [
            pay_event(0),
            pay_event(0, tx=""),
            pay_event(0, tx=None),
            pay_event(None),
            create(0),
        ],
    )
    receipts_df = events(spark, RECEIPTS, [receipt(2), receipt(1), receipt(0, tx="")])
    assert rows(
        payments.match_payments(payments_df, receipts_df), "pay_seq", "receipt_seq"
    ) == [(1, 1), (1, 2)]
    reconciled_df = payments.reconcile_payments(
        payments.build_ledger_entries(payments_df, receipts_df)
    )
    assert rows(reconciled_df, "status", "pay_seq", "receipt_seq") == [
        ("matched", 1, 2),
        *(("unmatched_pay", seq, None) for seq in (2, 3, 4)),
        *(("unmatched_receipt", None, seq) for seq in (1, 3)),
    ]
