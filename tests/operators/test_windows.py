from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from shopsignals.operators.ranking import format_ranking_reports, sliding_top_n, top_n
from shopsignals.operators.windows import (
    SlidingWindow,
    build_event_spans,
    sliding_counts,
    sliding_distinct_counts,
)
from tests.events import rows, setting, table

SCHEMA = "key string, member bigint, event_ts timestamp"
WINDOW_SPECS = [
    (f"{size} seconds", f"{slide} seconds")
    for size, slide in ((5, 5), (60, 5), (13, 5), (7, 4))
]


@pytest.fixture(scope="module")
def scattered(spark):
    rng = random.Random(5)
    # The last offset is before the Unix epoch, where rounding towards zero would assign the wrong windows.
    events = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice([1, 2, 3, None]),
            start + rng.randrange(800) / 4,
        )
        for start in (0, 5_000, -1_704_067_300)
        for _ in range(100)
    ]
    return table(spark, SCHEMA, [*events, ("a", 1, None)])


@pytest.mark.parametrize("size, slide", WINDOW_SPECS)
def test_sliding_counts_match_builtin_window(scattered, size, slide):
    expected_df = scattered.groupBy(F.window("event_ts", size, slide), "key").count()
    counts_df = sliding_counts(scattered, ["key"], SlidingWindow.of(size, slide))
    assert rows(counts_df) == rows(expected_df, "window.end", "key", "count")


@pytest.mark.parametrize("size, slide", WINDOW_SPECS)
def test_sliding_distinct_counts_match_builtin_window(scattered, size, slide):
    expected_df = scattered.groupBy(F.window("event_ts", size, slide), "key").agg(
        count_distinct("member").alias("cnt")
    )
    counts_df = sliding_distinct_counts(
        scattered, ["key"], "member", SlidingWindow.of(size, slide)
    )
    assert rows(counts_df) == rows(
        expected_df.filter("cnt > 0"), "window.end", "key", "cnt"
    )


def test_event_is_counted_in_every_overlapping_one_day_window(spark):
    counts_df = sliding_counts(
        table(spark, SCHEMA, [("a", 1, 0)]),
        ["key"],
        SlidingWindow.of("1 day", "5 seconds"),
    )
    assert rows(counts_df) == [(end, "a", 1) for end in range(5, 86_401, 5)]


@pytest.mark.parametrize(
    "size, slide",
    [("5 seconds", "0 seconds"), ("5 seconds", "6 seconds"), ("1 month", "1 day")],
)
def test_rejects_invalid_window_specs(size, slide):
    with pytest.raises(ValueError):
        SlidingWindow.of(size, slide)


@pytest.mark.parametrize("size", [4, 40, 300])
def test_sliding_top_n_matches_brute_force_with_and_without_pruning(spark, size):
    rng = random.Random(size)
    events = [
        (f"k{int(rng.paretovariate(0.6)) % 30}", 1, rng.randrange(900))
        for _ in range(900)
    ]
    expected = []
    for end in range(1, 900 + size):
        counts = Counter(key for key, _, time in events if end - size <= time < end)
        top_entries = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[
            :3
        ]
        expected += [
            (end, rank, key, cnt) for rank, (key, cnt) in enumerate(top_entries, 1)
        ]
    window = SlidingWindow.of(f"{size} seconds", "1 second")
    assert (
        rows(
            sliding_top_n(
                build_event_spans(table(spark, SCHEMA, events), ["key"], window),
                "key",
                window,
                3,
            )
        )
        == expected
    )


def test_two_stage_top_n_is_exact_above_window_group_limit(spark):
    scores_df = spark.range(3_000).selectExpr(
        "'g' AS group", "id AS name", "id % 7 AS score"
    )
    with setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", 2):
        assert rows(
            top_n(scores_df, ["group"], "score", "name", 3), "rank", "name"
        ) == [(1, 6), (2, 13), (3, 20)]


def test_ranking_reports_use_numeric_rank_order_and_utc(spark):
    ranking_rows = [(300, rank, f"%s{rank}", 20 - rank) for rank in range(11, 0, -1)]
    rankings_df = table(
        spark, "window_end timestamp, rank int, url string, cnt bigint", ranking_rows
    )
    lines = "".join(
        f"NO{rank}:url = %s{rank}\tviews = {20 - rank}\n" for rank in range(1, 12)
    )
    expected_report = f"Window end: 2024-01-01 00:05:00.0\n{lines}{'=' * 24}\n\n"
    assert rows(format_ranking_reports(rankings_df, "url", "url")) == [
        (300, expected_report)
    ]
