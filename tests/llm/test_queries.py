from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from shopsignals.llm import queries
from shopsignals.workspace import materialize, setting
from tests.sql import assert_matches_sql, load_sql

CREDENTIAL_PATTERN = (
    r'AKIA[A-Z0-9]{16}|(?i:password=[0-9a-f]{18}|token = "[0-9a-f]{40})'
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "query", [queries.similar_documents, queries.best_matches, queries.archived_pages]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), load_sql(query.__name__), data_dir, allow_empty=False
    )


@pytest.mark.parametrize(
    "query, label, verdict, least",
    [
        (queries.toxicity_scores, "toxic", "predicted", 0.9),
        (queries.quality_scores, "quality", "kept", 0.97),
    ],
)
def test_classifiers_meet_per_class_recall_on_held_out_documents(
    spark, data_root, query, label, verdict, least
):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.table(spark, data_dir, "labels"), "doc_id")
    )
    recall_by_class = dict(
        held_out_df.groupBy(label)
        .agg(avg((col(verdict).cast("int") == col(label)).cast("int")))
        .collect()
    )
    assert min(recall_by_class[0], recall_by_class[1]) >= least


def test_each_pipeline_stage_applies_its_transformation(spark, data_dir):
    docs_df = queries.table(spark, data_dir, "documents")
    input_dtypes = docs_df.dtypes
    stage_outputs = [docs_df.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(docs_df.collect())
    raw, filtered, deduplicated, redacted, mixed, tokenized = stage_outputs

    labels = dict(
        queries.table(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    retained_ids = {row.doc_id for row in filtered}
    assert (
        sum((doc_id in retained_ids) != label for doc_id, label in labels.items())
        <= len(labels) / 100
    )
    assert set(deduplicated) < set(filtered) < set(raw)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        < len({row.text for row in filtered})
    )

    ids_with_credentials = {
        row.doc_id for row in deduplicated if re.search(CREDENTIAL_PATTERN, row.text)
    }
    assert (
        ids_with_credentials
        and {row.doc_id for row in set(redacted) ^ set(deduplicated)}
        == ids_with_credentials
    )
    assert all(
        row.n_chars == len(row.text) and not re.search(CREDENTIAL_PATTERN, row.text)
        for row in redacted
    )

    sample_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(redacted) and 1 < max(sample_counts.values()) <= 3
    assert Counter(row.doc_id for row in tokenized) == sample_counts and all(
        row.round_trip for row in tokenized
    )


def test_pipeline_assigns_positions_in_training_order(spark, data_dir, monkeypatch):
    ordered_df = corpus_pipeline.mix_sources(
        spark, queries.table(spark, data_dir, "documents"), data_dir
    )
    expected = list(enumerate(row.doc_id for row in ordered_df.collect()))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        tokens_df = corpus_pipeline.run(spark, data_dir)
    assert sorted(tokens_df.select("position", "doc_id").collect()) == expected
