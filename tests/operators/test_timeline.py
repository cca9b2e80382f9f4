from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from shopsignals.operators.timeline import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    MAX_SLICES,
    SLICE_ROWS_CONF_KEY,
    Timeline,
    first_after,
    last_before,
    max_before,
    running_count,
    running_max,
    scan,
)
from tests.events import sort_nulls_first, rows, setting, table

SCHEMA = "seq bigint, key string, value bigint, event_ts timestamp"


def test_running_aggregates_match_python_reference(spark, slicing):
    rng = random.Random(3)
    events = [
        (
            seq,
            rng.choice(["hot", "hot", "a", "b", None]),
            rng.choice([None] * 9 + [seq % 17]),
            rng.randrange(6),
        )
        for seq in rng.sample(range(-500, 500), 300)
    ]
    events_by_key = defaultdict(list)
    for seq, key, value, _ in sorted(events, key=lambda row: (row[3], row[0])):
        events_by_key[key].append((seq, value))
    expected = []
    for key_events in events_by_key.values():
        for index, (seq, current) in enumerate(key_events):
            preceding = [value for _, value in key_events[:index] if value is not None]
            following = [
                value for _, value in key_events[index + 1 :] if value is not None
            ]
            running_values = preceding + [current] * (current is not None)
            neighbors = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            max_values = max(running_values, default=None), max(preceding, default=None)
            expected.append(
                (
                    seq,
                    index + 1,
                    len(running_values),
                    *max_values,
                    *neighbors,
                    index or None,
                )
            )

    value = col("value")
    first_pass = {
        "number": running_count(),
        "known": running_count(value >= 0),
        "highest": running_max(value),
        "highest_before": max_before(value),
        "last": last_before(value),
        "next": first_after(value),
    }
    second_pass = {"previous_number": last_before(col("number"))}
    scanned_df = scan(
        table(spark, SCHEMA, events), ["key"], EVENT_ORDER, first_pass, second_pass
    )
    assert scanned_df.columns == [
        "seq",
        "key",
        "value",
        "event_ts",
        *first_pass,
        *second_pass,
    ]
    assert rows(scanned_df, "seq", *first_pass, *second_pass) == sort_nulls_first(
        expected
    )


def test_scan_without_keys_treats_input_as_one_group(spark, slicing):
    seq_df = spark.range(0, 300, 3).toDF("seq")
    assert rows(scan(seq_df, [], ARRIVAL_ORDER, {"n": running_count()})) == [
        (3 * n, n + 1) for n in range(100)
    ]


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    skewed_df = spark.range(90_000).select(
        col("id").alias("seq"),
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 5_000).alias("key"),
        timestamp_seconds(lit(0)).alias("event_ts"),
    )
    with (
        setting(spark, SLICE_ROWS_CONF_KEY, 500),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        timeline = Timeline.measure(skewed_df, ["key"])
        scanned_df = timeline.scan(skewed_df, {"n": running_count()}).withColumn(
            "task", spark_partition_id()
        )
        partition_stats = rows(
            scanned_df.filter("key = -1")
            .groupBy("task")
            .agg(F.count("n").alias("rows"), F.max("n").alias("n"))
        )
    assert len({split_point[0] for split_point in timeline.cuts}) == 1
    assert max(count for _, count, _ in partition_stats) < 30_000 / 3
    assert max(row_number for _, _, row_number in partition_stats) == 30_000


def test_uniformly_distributed_keys_are_not_split(spark):
    uniform_df = spark.range(50_000).select(
        col("id").alias("seq"), (col("id") % 1_000).alias("key")
    )
    with setting(spark, SLICE_ROWS_CONF_KEY, 20):
        assert Timeline.measure(uniform_df, ["key"], ARRIVAL_ORDER).cuts == ()


def test_split_point_count_is_bounded(spark):
    with setting(spark, SLICE_ROWS_CONF_KEY, 1):
        split_points = Timeline.measure(
            spark.range(1_000_000).toDF("seq"), [], ARRIVAL_ORDER
        ).cuts
    assert 0.9 * MAX_SLICES < len(split_points) < 1.1 * MAX_SLICES
