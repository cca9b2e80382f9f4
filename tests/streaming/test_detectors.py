"""Tests for streaming detectors: results across micro-batches and restarts, and state eviction."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import product

import pandas as pd
import pytest

from shopsignals.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS, ORDERS, RECEIPTS
from shopsignals.sources.readers import stream_events
from shopsignals.streaming import logins, orders, payments
from shopsignals.streaming.ads import start_ad_click_blacklist
from shopsignals.streaming.late_events import split_late_events
from shopsignals.streaming.output import StreamOutput
from shopsignals.streaming.patterns import (
    SALT_BUCKETS,
    _compact_request_reply_events,
    _find_open_requests,
)
from shopsignals.streaming.replay import backfill
from shopsignals.streaming.shoppers import start_abandoned_carts
from tests.events import (
    behavior_event,
    click,
    create,
    login_event,
    pay_event,
    receipt,
    rows,
    setting,
)

LOCAL_MIDNIGHT = 57_600


def test_click_limit_applies_in_arrival_order_and_warns_once(live):
    job = live(start_ad_click_blacklist, AD_CLICKS, limit=2)
    job.deliver([click(50), click(50, user=None)])
    job.deliver([click(40), click(30), click(20)])
    job.repeat_last_batch()
    job.deliver([click(10), click(LOCAL_MIDNIGHT + 1)])
    job.deliver([click(60)])
    assert job.table("passed_clicks", "seq") == [(1,), (2,), (3,), (7,)]
    assert job.table("click_warnings", "seq", "click_day", "click_ts") == [
        (4, date(2024, 1, 1), 30)
    ]
    assert job.table("late_clicks", "seq") == [(8,)]
    assert job.state_rows() == 1


def test_burst_alerts_on_close_without_further_user_events(live):
    job = live(logins.start_login_fail_bursts, LOGINS)
    failures = [login_event("fail", time, user) for user in (1, 2) for time in (0, 1)]
    job.deliver([*failures, login_event("success", 5, user=3)])
    assert job.table("login_fail_bursts") == []
    job.deliver(
        [
            login_event("fail", 2, user=1),
            login_event("success", 2, user=2),
            login_event("success", 9, user=3),
        ]
    )
    job.repeat_last_batch()
    assert job.table(
        "login_fail_bursts", "user_id", "first_fail_ts", "last_fail_ts", "fail_count"
    ) == [(1, 0, 2, 3)]
    assert job.held("seq") == {5, 8}


def test_consecutive_bursts_keep_start_times_across_batches(live):
    job = live(logins.start_login_fail_bursts, LOGINS, delay="0 seconds")
    job.deliver([login_event("fail", time) for time in range(5)])
    job.deliver(
        [
            login_event("fail", 5),
            login_event("fail", 6),
            login_event("success", 6),
            login_event("fail", 6),
            login_event("fail", 7),
        ]
    )
    job.deliver([login_event("success", 20)])
    assert job.table(
        "login_fail_bursts", "first_fail_ts", "last_fail_ts", "fail_count"
    ) == [(0, 2, 3), (3, 5, 3), (6, 7, 2)]


def test_out_of_order_success_between_failures_suppresses_alert(live):
    job = live(logins.start_login_fail_pattern, LOGINS)
    job.deliver(
        [login_event("fail", time, user) for user in (1, 2) for time in (0, 1)]
        + [login_event("success", 3.5, user=3)]
    )
    job.deliver(
        [
            login_event("success", 0.5, user=1),
            login_event("success", 0.4, user=2),
            login_event("success", 9, user=3),
        ]
    )
    job.repeat_last_batch()
    assert job.table("login_fail_pattern", "user_id", "first_seq", "last_seq") == [
        (2, 3, 4)
    ]
    assert job.table("login_fail_pattern_late", "seq") == [(7,)]
    assert job.held("seq") == {8}


def test_fail_pairs_alert_immediately_even_if_second_failure_is_late(live):
    job = live(logins.start_login_fail_pairs, LOGINS)
    job.deliver([login_event("fail", 9_000), login_event("fail", 9_000, user=2)])
    job.deliver([login_event("success", 9_001, user=2)])
    job.deliver([login_event("fail", 0), login_event("fail", None, user=2)])
    job.repeat_last_batch()
    assert job.table("login_fail_pairs", "first_seq", "last_seq") == [(1, 4)]
    assert job.held("seq") == {4}


def test_ip_spraying_counts_distinct_accounts_across_restarts(live):
    job = live(logins.start_login_ip_spraying, LOGINS, size="2 minutes", min_accounts=2)
    job.deliver([login_event("fail", 0, user=1)])
    job.deliver(
        [
            login_event("fail", 1, user=1),
            login_event("fail", 60, user=2),
            login_event("success", 500),
        ]
    )
    assert job.table("login_ip_spraying") == [(120, "192.0.2.1", 2, 3)]
    assert job.state_rows() == 0


def test_abandoned_cart_is_emitted_after_one_hour(live):
    job = live(start_abandoned_carts, BEHAVIOR)
    job.deliver(
        [
            behavior_event("cart", 0, item=1),
            behavior_event("cart", 0, item=2),
            behavior_event("pv", 10),
        ]
    )
    job.deliver(
        [
            behavior_event("buy", 3_599, item=1),
            behavior_event("buy", 3_600, item=2),
            behavior_event("pv", 3_601),
        ]
    )
    assert job.table("abandoned_carts", "item_id", "deadline_ts") == [(2, 3_600)]
    assert job.state_rows() == 0


def test_redelivered_events_are_deduplicated_across_restarts(live):
    job = live(orders.start_drop_redeliveries, ORDERS, delay="10 seconds")
    job.deliver([create(0), create(0), (1, "create", None, 0)])
    job.deliver([create(0), create(1), create(100, order=2)])
    assert job.state_rows() == 1
    job.repeat_last_batch()
    job.deliver([create(50, order=3), create(100, order=2)])
    assert job.table("order_events", "seq") == [(1,), (3,), (5,), (6,)]
    assert job.table("order_events_late", "seq") == [(7,)]

    rerun_output = StreamOutput(f"{job.output.folder}-again")
    backfill(
        job.spark,
        orders.start_drop_redeliveries,
        {ORDERS: job.output.path("order_events")},
        rerun_output,
    )
    assert rows(
        rerun_output.read(job.spark, "order_events", ORDERS.event_schema)
    ) == job.table("order_events", *ORDERS.event_columns)


def test_timeout_is_emitted_without_further_order_events(live):
    job = live(orders.start_order_timeouts, ORDERS)
    job.deliver([create(0, order=1), create(0, order=2), (3, "modify", "", 10)])
    job.deliver([pay_event(899, order=1), (3, "modify", "", 900)])
    assert job.table("order_timeouts", "order_id", "status", "pay_ts") == [
        (1, "paid", 899)
    ]
    job.deliver([(3, "modify", "", 901)])
    job.repeat_last_batch()
    assert job.table("order_timeouts/status=timeout", "order_id", "deadline_ts") == [
        (2, 900)
    ]
    assert job.state_rows() == 0


def test_longer_delay_after_restart_does_not_rewind_watermark(live):
    job = live(orders.start_order_status, ORDERS)
    job.deliver([create(0), create(1_000, order=2)])
    job.options["delay"] = "1 hour"
    job.deliver([create(1_001, order=3)])
    job.deliver([pay_event(10)])
    assert job.table("order_outcomes", "order_id", "status") == [(1, "timeout")]
    assert job.table("order_outcomes_late", "order_id", "event_type") == [(1, "pay")]


def test_overdue_payment_emits_timeout_then_pay_without_create(live):
    job = live(orders.start_order_status, ORDERS, delay="0 seconds")
    job.deliver(
        [create(0, order) for order in (1, 2, 3)]
        + [create(5, order=3), pay_event(899, order=1), pay_event(900, order=4)]
    )
    job.deliver(
        [
            pay_event(900, order=2),
            create(900, order=4),
            pay_event(901, order=3),
            (9, "modify", "", 902),
        ]
    )
    job.repeat_last_batch()
    assert job.table(
        "order_outcomes/route=paid", "order_id", "create_ts", "pay_ts"
    ) == [(1, 0, 899), (4, 900, 900)]
    assert job.table("order_outcomes/route=attention", "order_id", "status") == [
        (2, "paid_late"),
        (3, "pay_without_create"),
        (3, "timeout"),
    ]
    assert job.state_rows() == 0


def test_skewed_order_key_is_distributed_across_shards(live):
    job = live(orders.start_order_status, ORDERS)
    job.deliver([create(0), pay_event(0)] * 1_000 + [create(0)] * 1_000)
    assert max(map(len, job.shards())) < 1_000
    job.deliver([create(5)])
    job.deliver([pay_event(10), (2, "modify", "", 20)])
    expected = [(seq, "paid", 0) for seq in range(1, 2_000, 2)] + [(2_001, "paid", 10)]
    assert (
        sorted(job.table("order_outcomes", "open_seq", "status", "pay_ts")) == expected
    )
    assert job.state_rows() == 0


def test_compacting_same_timestamp_events_preserves_open_requests():
    sequences = [
        reply_flags
        for length in range(1, 11)
        for reply_flags in product([False, True], repeat=length)
    ]
    events = pd.DataFrame(
        [
            (key, 0, seq, is_reply)
            for key, reply_flags in enumerate(sequences)
            for seq, is_reply in enumerate(reply_flags)
        ],
        columns=["key", "time", "seq", "is_reply"],
    )
    for split_seq in range(10):
        parts = [
            _compact_request_reply_events(part, "key")
            for _, part in events.groupby(events["seq"] < split_seq)
        ]
        assert all(part["key"].value_counts().max() <= 5 for part in parts)
        assert _find_open_requests(pd.concat(parts), 1, ["key"], 9).equals(
            _find_open_requests(events, 1, ["key"], 9)
        )


def test_order_notices_are_written_once_and_printed_with_labels(live, capsys):
    job = live(orders.start_order_notices, ORDERS)
    job.output = replace(job.output, echo=True)
    job.deliver(
        [create(0, order) for order in (1, 2, 3)]
        + [pay_event(7, 1), pay_event(8, 4), pay_event(900, 2), create(999, 5)]
    )
    stdout = capsys.readouterr().out
    job.repeat_last_batch()
    assert job.table("order_notices", "open_seq", "label", "decided_ts", "msg") == [
        (1, "pay", 7, "Order 1 was paid at 2024-01-01 00:00:07 UTC"),
        (2, "timeout", 900, "Order 2 was paid late at 2024-01-01 00:15:00 UTC"),
        (3, "timeout", 900, "Order 3 timed out at 2024-01-01 00:15:00 UTC"),
        (
            5,
            "timeout",
            8,
            "Order 4 was paid without being created at 2024-01-01 00:00:08 UTC",
        ),
    ]
    assert (
        stdout.count("|order_notices/pay|"),
        stdout.count("|order_notices/timeout|"),
    ) == (1, 3)


def test_split_late_events_keeps_watermark_across_restarts(live):
    job = live(
        lambda events, output: split_late_events(events, LOGINS, output, "3 seconds"),
        LOGINS,
    )
    job.deliver(
        [
            login_event("fail", 10),
            login_event("fail", 7, user=None),
            login_event("fail", 8),
            login_event("fail", None),
        ]
    )
    job.deliver([login_event("fail", 6)])
    job.deliver(
        [login_event("fail", 7), login_event("fail", 20), login_event("fail", 17)]
    )
    job.repeat_last_batch()
    assert job.table("login_late", "seq", "newest_ts") == [
        (2, 10),
        (5, 10),
        (6, 10),
        (8, 20),
    ]
    assert job.table("login_on_time", "seq") == [(1,), (3,), (7,)]


def test_skewed_transaction_key_is_distributed_across_tasks(live):
    job = live(payments.start_match_payments, ORDERS, RECEIPTS)
    job.deliver([pay_event(100)] * 60, [receipt(100)] * 5)
    assert job.table("payment_matches", "pay_seq", "receipt_seq") == list(
        product(range(1, 61), range(1, 6))
    )
    assert len(set(job.table("payment_matches", "_metadata.file_name"))) > 1


def test_batch_updates_state_only_for_affected_shards(live):
    job = live(logins.start_login_fail_pairs, LOGINS)
    job.deliver([login_event("fail", 0, user) for user in range(500)])
    with setting(job.spark, "spark.sql.shuffle.partitions", 3):
        job.deliver([login_event("fail", 1, user=77)])
    (state_operator,) = job.queries[0].lastProgress.stateOperators
    assert (state_operator.numRowsUpdated, state_operator.numRowsTotal) == (1, 32)
    assert job.table("login_fail_pairs", "first_seq", "last_seq") == [(78, 501)]


def test_payments_are_buffered_while_receipt_stream_lags(live):
    job = live(payments.start_match_payments, ORDERS, RECEIPTS)
    job.deliver(
        [pay_event(100), pay_event(5_000, tx="later")], [receipt(1, tx="earlier")]
    )
    job.deliver(
        [create(5_000)],
        [
            receipt(84),
            receipt(85),
            receipt(105),
            receipt(106),
            receipt(5_000, tx="other"),
        ],
    )
    assert job.state_rows() == 2 * SALT_BUCKETS
    job.repeat_last_batch()
    assert job.table("payment_matches", "pay_ts", "receipt_ts") == [
        (100, 85),
        (100, 105),
    ]


def test_reconciliation_uses_watermark_of_slower_stream(live):
    job = live(payments.start_reconcile_payments, ORDERS, RECEIPTS)
    job.deliver(
        [pay_event(0), pay_event(1), pay_event(None), pay_event(500, tx="later")], []
    )
    # After a restart, Spark advances the watermark only once both streams have received data.
    job.deliver([create(500)], [receipt(3, tx="stray")])
    assert job.table("reconciliation", "status", "pay_seq") == [("unmatched_pay", 3)]
    job.deliver([create(500)], [receipt(6), receipt(500, tx="other")])
    job.repeat_last_batch()
    assert job.table("reconciliation", "status", "pay_seq", "receipt_seq") == [
        ("matched", 2, 2),
        ("unmatched_pay", 1, None),
        ("unmatched_pay", 3, None),
        ("unmatched_receipt", None, 1),
    ]
    assert job.held("tx_id") == {"later", "other"}


def test_records_matched_in_earlier_batch_are_no_longer_pending(live):
    job = live(payments.start_reconcile_payments, ORDERS, RECEIPTS)
    job.deliver(
        [pay_event(0), pay_event(0), pay_event(0), create(3)], [receipt(1), receipt(3)]
    )
    job.deliver([create(50)], [receipt(50, tx="other")])
    expected = [("matched", 1, 1), ("matched", 2, 2), ("unmatched_pay", 3, None)]
    assert job.table("reconciliation", "status", "pay_seq", "receipt_seq") == expected


def test_order_dependent_job_rejects_text_stream_without_sequence_numbers(
    spark, tmp_path, output
):
    with pytest.raises(ValueError, match="arrival position"):
        logins.start_login_fail_pairs(
            stream_events(spark, LOGINS, str(tmp_path), "text"), StreamOutput(output)
        )
