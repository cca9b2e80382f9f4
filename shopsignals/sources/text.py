"""Read text files as one row per line, with sequence numbers in arrival order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
    xxhash64,
)

from shopsignals.sinks.tables import read_table
from shopsignals.workspace import materialize

_BLOCK_KEYS = ["file_path", "block_start"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Rename a text scan's ``value`` column to ``line`` and add the source file path and block start offset."""
    return text_df.select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each block's line count, preceding line count and first row ID from ``with_file_metadata`` output.

    Any additional columns must be constant within a block and are preserved. The unpartitioned running
    total covers only one row per block, a list Spark already holds in full to plan the scan.
    """
    blocks_df = (
        lines_df.withColumn("_row", monotonically_increasing_id())
        .groupBy(lines_df.drop("line").columns)
        .agg(F.min("_row").alias("top_row"), count("*").alias("lines"))
    )
    return blocks_df.withColumn(
        "lines_above", F.sum("lines").over(Window.orderBy(*_BLOCK_KEYS)) - col("lines")
    )


def number_lines(
    lines_df: DataFrame, blocks_df: DataFrame, first_seq: int = 0
) -> DataFrame:
    """Join each line to its block's columns and assign ``seq``, ordered by file path and then line position.

    A task reads a block sequentially, including on retry, so row IDs within a block are consecutive
    and deterministic, and the lines do not need to be sorted.
    """
    indexed_df = lines_df.select(
        "line", *_BLOCK_KEYS, monotonically_increasing_id().alias("_row")
    )
    index_in_block = col("_row") - col("top_row")
    seq = when(
        index_in_block.between(0, col("lines") - 1),
        lit(first_seq) + col("lines_above") + index_in_block,
    )
    validated_seq = seq.otherwise(
        raise_error("the text files or their splits changed while they were being read")
    )
    return indexed_df.join(blocks_df, _BLOCK_KEYS, "left").withColumn(
        "seq", validated_seq
    )


def read_text(spark: SparkSession, source: str) -> DataFrame:
    """Read a file, or a directory recursively, into rows of zero-based ``seq`` and ``line``."""
    return _read_numbered_lines(spark, source).select("seq", "line")


def read_text_in_sequence(
    spark: SparkSession, source: str, registry_path: str
) -> DataFrame:
    """Read like ``read_text``, continuing ``seq`` from the files recorded in the table at ``registry_path``.

    A file already registered with the same path and content keeps its sequence numbers. Any other file
    is assigned the next available range and added to the registry.
    """
    lines_df = _read_numbered_lines(spark, source)
    file_keys = ["file_path", "size", "checksum"]
    registry_df = read_table(
        spark,
        registry_path,
        "file_path string, size bigint, checksum decimal(38), first_seq bigint",
    )
    next_seq = registry_df.agg(F.max(col("first_seq") + col("size"))).first()[0] or 0
    checksum = F.sum(xxhash64("line").cast("decimal(38)")).alias("checksum")
    files_df = lines_df.groupBy("file_path").agg(
        count("*").alias("size"), checksum, F.min("seq").alias("top")
    )
    new_line_count = when(col("first_seq").isNull(), col("size"))
    new_first_seq = (
        F.sum(new_line_count).over(Window.orderBy("file_path"))
        - new_line_count
        + next_seq
    )
    assigned_df = materialize(
        files_df.join(registry_df, file_keys, "left").withColumn(
            "new_seq", new_first_seq
        ),
        "text-files",
    )
    assigned_df.select(
        *file_keys, col("new_seq").alias("first_seq")
    ).dropna().write.parquet(registry_path, mode="append")
    offsets_df = assigned_df.select(
        "file_path", (coalesce("first_seq", "new_seq") - col("top")).alias("shift")
    )
    return lines_df.join(offsets_df, "file_path").select(
        (col("seq") + col("shift")).alias("seq"), "line"
    )


def _read_numbered_lines(spark: SparkSession, source: str) -> DataFrame:
    lines_df = _scan_with_fixed_splits(spark, source)
    return number_lines(
        lines_df, materialize(compute_block_offsets(lines_df), "text-blocks")
    )


def _scan_with_fixed_splits(spark: SparkSession, source: str) -> DataFrame:
    """Return a ``with_file_metadata`` scan that uses the same file splits on every evaluation.

    Splits depend on the configuration of the session that opened the files and, by default, on the core count,
    which changes as executors are added or removed. A cloned session opens the files with the current count pinned.
    """
    scan_session = spark.newSession()
    scan_conf = {
        _MIN_PARTITIONS_CONF: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for key, value in scan_conf.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    view_name = f"lines_{uuid.uuid4().hex}"
    with_file_metadata(
        scan_session.read.text(source, recursiveFileLookup=True)
    ).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
