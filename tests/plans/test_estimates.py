"""Validate sketches, graph algorithms and models against exact results or holdout data."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from shopsignals.plans.ads import fraud_model
from shopsignals.plans.ads import jobs as ads
from shopsignals.plans.items import jobs as items
from shopsignals.plans.items.recommendations import recommend
from shopsignals.plans.logins import jobs as logins
from shopsignals.plans.orders import jobs as orders
from shopsignals.plans.pages import jobs as pages
from shopsignals.plans.pages.analysis import approx_hot_pages
from shopsignals.plans.shoppers import cart_model
from shopsignals.plans.shoppers import jobs as shoppers
from shopsignals.plans.traffic import jobs as traffic
from shopsignals.plans.traffic.forecast import forecast_category_traffic
from shopsignals.sources.feeds import AD_CLICKS, BEHAVIOR, FRAUD_LABELS_SCHEMA
from tests.events import behavior_event, click, events, rows, table, view
from tests.operators.test_graphs import dense_page_rank
from tests.sql import connect, load_sql

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def area_under_curve(conn, source: str, label_col: str) -> float:
    return conn.sql(f"""
        SELECT (sum(place * yes) - sum(yes) * (sum(yes) + 1) / 2) / sum(yes) / sum(1 - yes)
        FROM (SELECT {label_col}::INTEGER AS yes,
                     rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS place
              FROM {source})
    """).fetchall()[0][0]


def test_approx_unique_visitors_is_within_tolerance(spark, large_dir):
    with connect(
        large_dir, estimates=traffic.approx_unique_visitors(spark, large_dir)
    ) as conn:
        count_pairs = conn.sql("""
            WITH exact AS (
                SELECT category_id, make_timestamp(ts * 1000000)::DATE AS day, count(DISTINCT user_id) AS users
                FROM behavior_log
                WHERE behavior = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
                GROUP BY GROUPING SETS ((category_id, day), (category_id))
            )
            SELECT visitors, users
            FROM estimates e FULL JOIN exact x ON e.category_id = x.category_id AND visit_day IS NOT DISTINCT FROM day
        """).fetchall()
    assert all(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in count_pairs
    )


def test_approx_hot_pages_finds_heavy_hitters_beyond_sketch_capacity(spark):
    total = 400_000
    shuffled_id = col("id") * 7_919 % 400_000
    url = (
        when(shuffled_id < 2_000, "at the share")
        .when(shuffled_id < 3_599, "below it")
        .when(shuffled_id < 103_599, "home")
    )
    requests_df = spark.range(total).select(
        url.otherwise(shuffled_id.cast("string")).alias("url"),
        lit("GET").alias("method"),
        timestamp_seconds(lit(0)).alias("event_ts"),
    )
    hot_pages_df = approx_hot_pages(requests_df)
    exact_counts = {"at the share": 2_000, "home": 100_000}
    assert dict(rows(hot_pages_df, "url", "est_cnt")) == pytest.approx(
        exact_counts, abs=total / 1_000
    )
    assert rows(hot_pages_df.select("day_total").distinct()) == [(total,)]


def test_approx_hot_pages_is_exact_within_sketch_capacity(spark, odd_dir):
    with connect(odd_dir, found=pages.approx_hot_pages(spark, odd_dir)) as conn:
        exact_counts = conn.sql(f"""
            SELECT event_ts::DATE AS day, url, count(*) AS cnt, sum(count(*)) OVER (PARTITION BY day) AS total
            FROM ({load_sql("ingest_access_log")})
            WHERE method = 'GET'
            GROUP BY day, url
            QUALIFY cnt >= 0.0045 * total
        """)
        assert sorted(conn.table("found").fetchall()) == sorted(exact_counts.fetchall())


def test_page_rank_matches_dense_reference(spark, odd_dir):
    with connect(odd_dir) as conn:
        clickstream = conn.sql(f"""
            SELECT ip, epoch(event_ts), url FROM ({load_sql("ingest_access_log")})
            WHERE method = 'GET' ORDER BY ip, event_ts, seq
        """).fetchall()
    transitions = Counter(
        (a[2], b[2])
        for a, b in pairwise(clickstream)
        if a[0] == b[0] and b[1] - a[1] < 1_800 and a[2] != b[2]
    )
    expected = dense_page_rank(
        sorted({url for *_, url in clickstream}), transitions, 20
    )
    assert dict(rows(pages.page_importance(spark, odd_dir))) == pytest.approx(
        expected, rel=1e-10
    )


def test_login_abuse_rings_match_reference_connected_components(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with connect(data_dir) as conn:
        edges = conn.sql("""
            SELECT user_id, ip FROM login_log WHERE event_type = 'fail' AND user_id NOT NULL AND ip <> ''
        """)
        component_by_node = defaultdict(frozenset)
        for user, ip in edges.fetchall():
            component = component_by_node[user] | component_by_node[ip] | {user, ip}
            component_by_node.update(dict.fromkeys(component, component))
    expected = []
    for component in set(component_by_node.values()):
        users = [node for node in component if isinstance(node, int)]
        expected += [
            (user, min(users), len(users), len(component) - len(users))
            for user in users
        ]
    assert rows(logins.login_abuse_rings(spark, data_dir)) == sorted(expected)


def test_fraud_scores_meet_auc_threshold_on_test_split(spark, large_dir):
    with connect(large_dir, scores=ads.click_fraud_scores(spark, large_dir)) as conn:
        assert (
            area_under_curve(conn, "scores WHERE data_split = 'test'", "is_fraud")
            >= 0.85
        )
        click_counts_sql = "SELECT user_id, count(*) FROM ad_click_log WHERE user_id NOT NULL AND ts NOT NULL GROUP BY 1"
        scored_users_sql = (
            "SELECT user_id, click_count FROM scores WHERE score BETWEEN 0 AND 1"
        )
        assert sorted(conn.sql(scored_users_sql).fetchall()) == sorted(
            conn.sql(click_counts_sql).fetchall()
        )


def test_fraud_scores_ignore_holdout_labels_and_match_saved_model(spark, output):
    timestamped_clicks = [
        click(ts, user) for user in range(1, 12) for ts in range(user)
    ]
    clicks_df = events(spark, AD_CLICKS, [*timestamped_clicks, click(None, 12)])

    def compute_scores(holdout_label: bool, retrain: bool) -> list[tuple]:
        labels = [
            (user, holdout_label if user % 5 == 0 else user > 6)
            for user in range(2, 13)
        ] + [(1, None)]
        scored_df = fraud_model.score_click_fraud(
            clicks_df, table(spark, FRAUD_LABELS_SCHEMA, labels), output, retrain
        )
        return rows(scored_df, "user_id", "data_split", "score")

    baseline_scores = compute_scores(True, retrain=True)
    assert [split for _, split, _ in baseline_scores[:5]] == [
        "unlabelled",
        "train",
        "train",
        "train",
        "test",
    ]
    assert baseline_scores[1][2] < 0.5 < baseline_scores[-1][2]
    assert (
        baseline_scores
        == compute_scores(False, retrain=True)
        == compute_scores(False, retrain=False)
    )


def test_cart_scores_predict_conversions_on_holdout_day(spark, large_dir):
    with connect(
        large_dir, scores=shoppers.cart_conversion_scores(spark, large_dir)
    ) as conn:
        assert area_under_curve(conn, "scores", "bought") >= 0.65
        assert (
            abs(
                conn.sql("SELECT avg(score - bought::INTEGER) FROM scores").fetchall()[
                    0
                ][0]
            )
            < 0.05
        )
        expected_labels = conn.sql("""
            WITH events AS (FROM behavior_log WHERE user_id NOT NULL AND item_id NOT NULL AND ts NOT NULL)
            SELECT seq, EXISTS (FROM events b WHERE b.behavior = 'buy' AND b.user_id = c.user_id
                                AND b.item_id = c.item_id AND b.ts - c.ts BETWEEN 0 AND 3599)
            FROM events c
            WHERE behavior = 'cart' AND ts // 86400 = (SELECT max(ts) // 86400 FROM events)
        """)
        assert sorted(conn.sql("SELECT seq, bought FROM scores").fetchall()) == sorted(
            expected_labels.fetchall()
        )


def test_cart_scores_have_no_leakage_from_future_events(spark, output):
    history = [
        behavior_event("cart", 0, user=1),
        behavior_event("buy", 5, user=1),
        behavior_event("cart", 0, user=2),
        behavior_event("cart", SECONDS_PER_DAY - 1, user=3),
    ]
    known_events = [
        *history,
        behavior_event("cart", SECONDS_PER_DAY, user=2, category=None),
    ]
    future_events = [
        behavior_event("buy", SECONDS_PER_DAY, user=2),
        behavior_event("buy", SECONDS_PER_DAY + 1, user=3),
    ]
    before, after = (
        rows(
            cart_model.score_cart_conversion(events(spark, BEHAVIOR, records), output),
            "bought",
            "score",
        )
        for records in (known_events, future_events + known_events)
    )
    assert (before[0][0], after[0][0]) == (False, True)
    assert before[0][1] == after[0][1]


def test_duplicate_carts_are_scored_but_do_not_affect_training(spark, output):
    records = [
        behavior_event("cart", 0, user=1),
        behavior_event("buy", 5, user=1),
        behavior_event("cart", 0, user=2),
        behavior_event("cart", SECONDS_PER_DAY, user=2),
    ]
    baseline_scores, scores_with_duplicates = (
        rows(
            cart_model.score_cart_conversion(
                events(spark, BEHAVIOR, records + records[2:] * num_copies), output
            ),
            "score",
        )
        for num_copies in (0, 50)
    )
    assert scores_with_duplicates == baseline_scores * 51


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    with connect(
        large_dir, forecasts=traffic.category_traffic_forecast(spark, large_dir)
    ) as conn:
        forecast_error, baseline_error, hours_per_category = conn.sql("""
            WITH views AS (
                SELECT category_id, ts // 86400 AS day FROM behavior_log
                WHERE behavior = 'pv' AND category_id NOT NULL AND ts NOT NULL
            ), history AS (
                FROM views WHERE day < (SELECT max(day) FROM views)
            ), flat AS (
                SELECT category_id, count(*) / 24 / (SELECT count(DISTINCT day) FROM history) AS level
                FROM history GROUP BY category_id
            )
            SELECT sum(abs(forecast - actual)), sum(abs(level - actual)), count(forecast) / count(DISTINCT category_id)
            FROM flat FULL JOIN forecasts USING (category_id)
        """).fetchall()[0]
    assert hours_per_category == 24
    assert forecast_error <= 0.85 * baseline_error


def test_forecast_has_no_leakage_from_target_day(spark):
    records = [
        view(0),
        view(1),
        view(SECONDS_PER_DAY),
        view(SECONDS_PER_DAY + 3_600),
        view(SECONDS_PER_DAY, category=2),
    ]
    forecast = rows(
        forecast_category_traffic(events(spark, BEHAVIOR, records)),
        "window_end",
        "actual",
        "forecast",
    )
    zero_traffic_hours = [
        (SECONDS_PER_DAY + 3_600 * hour, 0, 0.0) for hour in range(3, 25)
    ]
    assert forecast == [
        (SECONDS_PER_DAY + 3_600, 1, 2.0),
        (SECONDS_PER_DAY + 7_200, 1, 0.0),
        *zero_traffic_hours,
    ]


def test_forecast_is_robust_to_one_off_spike(spark):
    records = [view(day * SECONDS_PER_DAY) for day in range(3) for _ in range(10)] + [
        view(0)
    ] * 5_000
    forecast_df = forecast_category_traffic(events(spark, BEHAVIOR, records))
    assert rows(forecast_df.filter("forecast > 0"), "actual", "forecast") == [
        (10, 30.0)
    ]


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    with connect(
        large_dir, advice=items.item_recommendations(spark, large_dir)
    ) as conn:
        hits, baseline_hits, users_with_full_list, total_users, already_viewed_count = (
            conn.sql("""
            WITH views AS (
                SELECT DISTINCT user_id, item_id, ts // 86400 = max(ts // 86400) OVER () AS held_out FROM behavior_log
                WHERE behavior = 'pv' AND user_id NOT NULL AND item_id NOT NULL AND ts NOT NULL
            ), history AS (
                FROM views WHERE NOT held_out
            ), chart AS (
                SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place
                FROM history GROUP BY item_id
            ), popular AS (
                SELECT user_id, item_id
                FROM (SELECT user_id, unnest(range(1, count(*) + 11)) AS place FROM history GROUP BY user_id)
                JOIN chart USING (place) ANTI JOIN history USING (user_id, item_id)
                QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place) <= 10
            )
            SELECT (SELECT count(DISTINCT user_id) FROM advice JOIN views USING (user_id, item_id)),
                   (SELECT count(DISTINCT user_id) FROM popular JOIN views USING (user_id, item_id)),
                   (SELECT count(*) FROM (SELECT 1 FROM advice GROUP BY user_id
                                          HAVING count(DISTINCT item_id) = 10 AND sum(rank) = 55)),
                   (SELECT count(DISTINCT user_id) FROM history),
                   (SELECT count(*) FROM advice JOIN history USING (user_id, item_id))
        """).fetchall()[0]
        )
    assert (users_with_full_list, already_viewed_count) == (total_users, 0)
    assert hits > baseline_hits


def test_recommendations_are_filled_until_unseen_items_are_exhausted(spark):
    records = [view(0, 1, item, item % 2) for item in range(12)]
    records += [view(0, 2, item, None) for item in range(9)] + [view(0, 3, 1)]
    recommendations = rows(recommend(events(spark, BEHAVIOR, records)))
    assert Counter(user for user, _, _ in recommendations) == {2: 3, 3: 10}
    assert {item for user, _, item in recommendations if user == 2} == {9, 10, 11}
    assert [item for user, _, item in recommendations if user == 3][:3] == [3, 5, 7]
