from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, md5, repeat

from shopsignals.llm.mixing import (
    schedule_by_source,
    round_robin_schedule,
    plan_mix,
    add_training_position,
)
from shopsignals.llm.queries import CURRICULUM
from tests.llm.corpus import make_df, sorted_tuples, with_conflicting_columns


def make_source_documents_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", rows),
        "size key position doc target",
    )


def expected_redistributed_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        exhausted_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not exhausted_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in exhausted_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_targets_are_redistributed_and_met(spark):
    rng = random.Random(14)
    doc_counts = {
        "B": 3,
        "a": 900,
        "": 60,
        "src10": 40,
        "src2": 200,
        "😀": 45,
        "￮": 20,
        None: 150,
    }
    rows = [
        ("w\t" * rng.randint(1, 40), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [
        (None, "a"),
        ("", "a"),
        (" \n", "blank"),
        ("x\xa0y\x0bz", None),
        ("w " * 3_000, "a"),
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)] + [
        (None, "no id", "a"),
        (5_000, "a b", "B"),
        (5_000, "a b", "B"),
    ]
    docs = make_source_documents_df(spark, rows)
    mix_plan = plan_mix(docs, CURRICULUM, buckets=16)
    allocations = mix_plan.account().collect()

    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert sorted_tuples(
        (row.doc_id, row.source, row.size) for row in allocations
    ) == sorted_tuples(doc_sizes)
    source_sizes = {
        source: sum(size for _, doc_source, size in doc_sizes if doc_source == source)
        for source in [*doc_counts, "blank"]
    }
    for source, target in expected_redistributed_targets(source_sizes).items():
        source_rows = [row for row in allocations if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
    assert (
        allocations
        == plan_mix(docs.repartition(5), CURRICULUM, buckets=16).account().collect()
    )

    ordered_df = mix_plan.training_order()
    samples = sorted(
        (position, row.doc_id)
        for row in allocations
        if row.size
        for position in row.positions
    )
    assert ordered_df.columns == docs.columns
    assert [row.doc_id for row in ordered_df.collect() if row.text] == [
        doc_id for _, doc_id in samples
    ]
    assert (
        "Python"
        not in (
            physical_plan := ordered_df._jdf.queryExecution().executedPlan().toString()
        )
        and "rangepartitioning" in physical_plan
    )


def test_cumulative_sampled_words_match_schedule_integral(spark):
    schedule_integrals = {
        "fading": lambda t: 2 * t - t * t,
        "steady": lambda t: t,
        "late": lambda t: 4 * max(t - 0.5, 0) ** 2,
    }
    docs = make_source_documents_df(
        spark,
        [
            (doc_id, "w", [*schedule_integrals, "unwanted"][doc_id % 4])
            for doc_id in range(2_400)
        ],
    )
    allocations = (
        plan_mix(
            docs,
            schedule_by_source({"fading": (2, 0), "steady": (1,), "late": (0, 0, 4)}),
            share=1.25,
        )
        .account()
        .collect()
    )
    for progress in (0.1, 0.5, 0.8, 1.0):
        sampled_counts = Counter(
            row.source
            for row in allocations
            for position in row.positions
            if position <= progress
        )
        assert all(
            abs(sampled_counts[source] - 1_000 * integral(progress)) <= 1
            for source, integral in schedule_integrals.items()
        )
        assert not sampled_counts["unwanted"]


def test_budget_exceeding_available_data_is_capped_at_max_epochs(spark):
    allocations_df = plan_mix(
        make_source_documents_df(spark, [(1, "a b", "x"), (2, "c", "y")]),
        round_robin_schedule((1,), (9,)),
        share=10,
        max_epochs=2,
    ).account()
    assert sorted_tuples(
        allocations_df.select("doc_id", "target", "taken").collect()
    ) == [(1, 4.0, 4), (2, 2.0, 2)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    mix_plan = plan_mix(make_source_documents_df(spark, rows), CURRICULUM)
    assert [tuple(row)[:5] for row in mix_plan.account().collect()] == [
        (1, 0, 0, 0.0, 0)
    ] * len(rows)
    assert mix_plan.training_order().isEmpty()


def test_training_position_recovers_write_order_when_larger_files_are_read_first(
    spark, output
):
    ordered_df = spark.range(400, numPartitions=4).select(
        "id", repeat(md5(col("id").cast("string")), "id")
    )
    with_conflicting_columns(
        ordered_df.toDF("id", "text"), "position doc row file path _metadata"
    ).write.parquet(output)
    stored_df = spark.read.parquet(output)
    assert stored_df.first().id > 0
    indexed_df = add_training_position(stored_df)
    assert indexed_df.columns == stored_df.columns
    assert sorted(indexed_df.select("id", "position").collect()) == [
        (index, index) for index in range(400)
    ]
    assert add_training_position(stored_df.filter("id < 0")).isEmpty()


def test_training_position_follows_input_order_for_non_file_sources(spark):
    indexed_df = add_training_position(spark.range(9, 0, -1, numPartitions=3))
    assert [row.id for row in indexed_df.orderBy("position").collect()] == list(
        range(9, 0, -1)
    )
