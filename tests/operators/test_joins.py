from __future__ import annotations

import random
from contextlib import ExitStack
from itertools import groupby, zip_longest

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from shopsignals.operators.joins import (
    asof_join,
    band_join,
    lookup_join,
    pair_by_rank,
    pair_first_come,
)
from tests.events import sort_nulls_first, rows, setting, table

SCHEMA = "key bigint, event_ts timestamp, seq bigint"


def make_join_events(seed: int) -> list[tuple]:
    """Return sorted events whose keys range from dense to sparse. Both join sides use the same ``seq`` values."""
    rng = random.Random(seed)
    return sorted(
        (seq % 4, rng.randrange(4 ** (seq % 4 + 1)), seq) for seq in range(200)
    )


LEFT = make_join_events(1)
RIGHT = make_join_events(2)
TAGGED_EVENTS = [(*event, True) for event in LEFT] + [
    (*event, False) for event in RIGHT[:-20]
]


def test_band_join_returns_each_pair_once(spark):
    expected = [
        (a[0], a[2], b[2])
        for a in LEFT
        for b in RIGHT
        if a[0] == b[0] and -2 <= b[1] - a[1] <= 1
    ]
    left_df = table(spark, SCHEMA, LEFT).toDF("key", "a_ts", "a")
    right_df = table(spark, SCHEMA, RIGHT).toDF("key", "b_ts", "b")
    pairs_df = band_join(
        left_df, right_df, "key", "a_ts", "b_ts", "-2 seconds", "1 second"
    )
    assert rows(pairs_df, "key", "a", "b") == sort_nulls_first(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_event(spark, slicing, forward):
    def find_nearest_seq(key: int, time: int) -> int | None:
        candidates = [
            b[2]
            for b in RIGHT
            if b[0] == key and (b[1] >= time if forward else b[1] <= time)
        ]
        return candidates[0 if forward else -1] if candidates else None

    null_key_rows = [(None, 0, 999)]
    joined_df = asof_join(
        table(spark, SCHEMA, LEFT + null_key_rows),
        table(spark, SCHEMA, RIGHT + null_key_rows),
        ["key"],
        forward,
    )
    assert rows(
        joined_df.select("seq", col("match.seq").alias("match"))
    ) == sort_nulls_first(
        [(seq, find_nearest_seq(key, time)) for key, time, seq in LEFT] + [(999, None)]
    )


def collect_seq_pairs(pairs_df) -> list[tuple]:
    return rows(
        pairs_df.select(col("left.seq").alias("left"), col("right.seq").alias("right"))
    )


def test_pair_by_rank_matches_zip_longest(spark, slicing):
    expected = []
    for key in range(4):
        sides = (
            [seq for k, _, seq, s in TAGGED_EVENTS if (k, s) == (key, is_left)]
            for is_left in (True, False)
        )
        expected += zip_longest(*sides)
    events_df = table(spark, f"{SCHEMA}, is_left boolean", TAGGED_EVENTS)
    assert collect_seq_pairs(
        pair_by_rank(events_df, "key", "is_left")
    ) == sort_nulls_first(expected)


def test_pair_first_come_matches_fifo_reference(spark, slicing):
    timeout_by_side = {True: 5, False: 3}
    expected = []
    for _, key_events in groupby(
        sorted(TAGGED_EVENTS, key=lambda e: (e[0], e[1], not e[3], e[2])),
        lambda event: event[0],
    ):
        unmatched = []
        for _, time, seq, is_left in key_events:
            match = next(
                (
                    e
                    for e in unmatched
                    if e[2] != is_left and time <= e[0] + timeout_by_side[e[2]]
                ),
                None,
            )
            if match is None:
                unmatched.append((time, seq, is_left))
            else:
                unmatched.remove(match)
                expected.append((seq, match[1]) if is_left else (match[1], seq))
        expected += [
            (seq, None) if is_left else (None, seq) for _, seq, is_left in unmatched
        ]
    events_df = table(spark, f"{SCHEMA}, is_left boolean", TAGGED_EVENTS)
    assert collect_seq_pairs(
        pair_first_come(events_df, "key", "is_left", "5 seconds", "3 seconds")
    ) == sort_nulls_first(expected)


def test_lookup_join_splits_hot_key_across_partitions(spark):
    large_cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.shuffle.partitions": 32,
    }
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 900)
    facts_df = spark.range(0, 90_000, 1, 8).withColumn("key", skewed_key)
    with ExitStack() as stack:
        for name, value in large_cluster_conf.items():
            stack.enter_context(setting(spark, name, value))
        joined_df = lookup_join(
            facts_df, facts_df.groupBy("key").count(), ["key"]
        ).withColumn("task", spark_partition_id())
        hot_key_rows = [row for row in joined_df.collect() if row.key == 0]
    assert {row["count"] for row in hot_key_rows} == {30_000}
    assert len({row.task for row in hot_key_rows}) >= 4
