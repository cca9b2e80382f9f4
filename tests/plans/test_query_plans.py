"""Check physical plan properties that affect scalability, such as shuffle counts and pushdown."""

from __future__ import annotations

import re

import pytest

from shopsignals.operators.timeline import SLICE_ROWS_CONF_KEY
from shopsignals.plans.ads import analysis as ads
from shopsignals.plans.items import analysis as items
from shopsignals.plans.logins import analysis as logins
from shopsignals.plans.marketing import analysis as marketing
from shopsignals.plans.orders import analysis as orders
from shopsignals.plans.pages import analysis as pages
from shopsignals.plans.payments import analysis as payments
from shopsignals.plans.shoppers import analysis as shoppers
from shopsignals.plans.traffic import analysis as traffic
from shopsignals.plans.traffic import summaries
from shopsignals.sources.feeds import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
)
from shopsignals.sources.readers import read_log
from tests.events import setting

SHUFFLE_LIMITS = [
    (items.hot_items, [BEHAVIOR], 4),
    (items.item_window_counts, [BEHAVIOR], 2),
    (pages.approx_hot_pages, [ACCESS], 1),
    (traffic.page_views, [BEHAVIOR], 1),
    (traffic.unique_visitors, [BEHAVIOR], 2),
    (traffic.rolling_unique_visitors, [BEHAVIOR], 3),
    (summaries.visitor_bitmaps, [BEHAVIOR], 1),
    (shoppers.visitor_sessions, [BEHAVIOR], 1),
    (shoppers.purchase_funnel, [BEHAVIOR], 2),
    (marketing.channel_counts, [MARKETING], 2),
    (ads.ad_clicks_by_province, [AD_CLICKS], 2),
    (ads.cap_clicks, [AD_CLICKS], 1),
    (logins.login_fail_pattern, [LOGINS], 1),
    (orders.order_timeouts, [ORDERS], 1),
    (orders.order_status, [ORDERS], 1),
    (payments.match_payments, [ORDERS, RECEIPTS], 2),
]


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(analysis, *feeds) -> str:
        with (
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
            setting(spark, "spark.sql.maxMetadataStringLength", 1_000),
        ):
            analysis(*(read_log(spark, feed, odd_dir) for feed in feeds)).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "analysis, feeds, shuffles",
    SHUFFLE_LIMITS,
    ids=[case[0].__name__ for case in SHUFFLE_LIMITS],
)
def test_plan_avoids_expensive_operators_and_stays_within_shuffle_limit(
    plan_of, analysis, feeds, shuffles
):
    plan = plan_of(analysis, *feeds)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast|Expand",
        plan,
    )
    assert plan.count("Exchange ") <= shuffles


@pytest.mark.parametrize(
    "analysis, feed, shuffles",
    [
        (shoppers.visitor_sessions, BEHAVIOR, 3),
        (orders.order_timeouts, ORDERS, 1),
        (ads.cap_clicks, AD_CLICKS, 1),
    ],
)
def test_slicing_skewed_keys_adds_no_extra_log_scan(
    spark, plan_of, analysis, feed, shuffles
):
    with setting(spark, SLICE_ROWS_CONF_KEY, 3), setting(
        spark, "spark.sql.shuffle.partitions", 200
    ):
        plan = plan_of(analysis, feed)
    assert "slice-summaries" in plan
    assert len(re.findall(r"FileScan .*_log\.parquet", plan)) == 1
    assert plan.count("Exchange hashpartitioning") <= shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan_match = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of(items.hot_items, BEHAVIOR)
    )
    assert (
        "EqualTo(behavior,pv)" in scan_match[1]
        and "IsNotNull(item_id)" in scan_match[1]
    )
    assert scan_match[2] == "struct<item_id:bigint,behavior:string,ts:bigint>"


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit \[window_end.*, 5, Partial",
        plan_of(items.hot_items, BEHAVIOR),
    )


def test_access_log_line_is_split_only_once(plan_of):
    assert plan_of(pages.approx_hot_pages, ACCESS).count("split(") == 1
