"""Corpus preparation pipeline: from raw documents to token ids in training order.

Each stage takes the previous stage's output and the table directory. All stages except the last
preserve the schema of the ``documents`` table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, lit, size

from shopsignals.llm import bpe, jaccard, mixing, quality, queries, secrets
from shopsignals.llm.starter_findings import generate_starter_findings
from shopsignals.workspace import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their text and site."""
    model = quality.train_quality_model(docs, queries.table(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, model, **queries.document_site_columns())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` from the redacted text."""
    model = secrets.train_secret_model(generate_starter_findings(spark))
    return secrets.redact_secrets(docs, model).withColumn(
        "n_chars", char_length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share and return the documents in training order."""
    return mixing.plan_mix(docs, queries.CURRICULUM).training_order()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's training ``position``, its token ``ids``, and whether they decode to the original text."""
    return bpe.round_trip(
        mixing.add_training_position(docs), queries.load_default_tokenizer()
    ).select(
        "doc_id",
        "source",
        "position",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, retaining only each stage's Parquet output in the shared directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(
            spark, partial(stage, spark, docs, sf_dir), name, release_shuffles=True
        )
    return docs
