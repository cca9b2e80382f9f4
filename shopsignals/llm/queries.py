"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
)

from shopsignals.llm import bpe, mixing, quality, secrets, toxicity, warc
from shopsignals.llm.embedding_dedup import link_embeddings
from shopsignals.llm.jaccard import jaccard_join
from shopsignals.llm.repeats import remove_repeats
from shopsignals.llm.starter_findings import generate_starter_findings
from shopsignals.llm.top_k import top_k
from shopsignals.workspace import materialize, create_scratch_dir

# Sources are assigned round-robin to three groups whose weights average 5, 2 and 1 over the training run.
# The first group peaks at the start, the second halfway through, and the third at the end.
CURRICULUM = mixing.round_robin_schedule(
    (6.75, 4.5, 4.25), (1, 2.5, 2), (0.25, 1, 1.75)
)
TOXICITY_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def document_site_columns() -> dict[str, Column]:
    """Use ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return {"host": col("source"), "path": col("lang")}


def is_held_out() -> Column:
    """Flag the 25% holdout split, whose labels are excluded from training in the classifier reports."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and links at Jaccard similarity 0.9 over three-word shingles."""
    return jaccard_join(table(spark, data_dir, "documents"), width=3, threshold=0.9)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that also occur in an earlier document."""
    return remove_repeats(table(spark, data_dir, "documents"), min_length=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for every 100th embedding."""
    embeddings = table(spark, data_dir, "embeddings")
    return top_k(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10, scale=1024
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        docs, table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out(), "score", predicted
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component at cosine similarity 0.9."""
    return link_embeddings(table(spark, data_dir, "embeddings"), threshold=0.9)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files, then read them back and list their records."""
    archive_dir = f"{create_scratch_dir(spark, 'archives')}/pages"
    # The table has no fetch timestamp, so use the Unix epoch as a placeholder.
    records = warc.build_response_records(
        table(spark, data_dir, "pages"), fetched=lit("1970-01-01T00:00:00Z")
    )
    warc.write_archives(warc.deduplicate(records, min_bytes=0), archive_dir)

    payload_digest = coalesce(warc.digest(col("payload")), "payload_digest")
    headers = (
        warc.read_archives(spark, archive_dir)
        .withColumn("payload_digest", payload_digest)
        .drop("payload", "http_head")
    )
    return warc.resolve_revisits(materialize(headers, "archive-headers")).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original_page_id").alias("refers_to"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's scored candidate credentials and a digest of its redacted text."""
    model = secrets.train_secret_model(generate_starter_findings(spark))
    findings = col("findings")
    return secrets.scan_secrets(table(spark, data_dir, "documents"), model).select(
        "doc_id",
        size(findings).cast("long").alias("n_candidates"),
        size(F.filter(findings, lambda finding: finding.score >= 0.5))
        .cast("long")
        .alias("n_secrets"),
        sha2("redacted", 256).alias("redacted_sha256"),
        findings,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document the curriculum samples, and at what point in training."""
    return mixing.plan_mix(
        table(spark, data_dir, "documents"), CURRICULUM, share=1.0, max_epochs=3
    ).account()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        table(spark, data_dir, "documents"), load_default_tokenizer()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, and flag whether it meets the threshold."""
    docs = table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        docs, table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scores = quality.score_quality(docs, model, **document_site_columns())
    return scores.select("*", (col("score") >= 0.5).alias("kept"), is_held_out())
