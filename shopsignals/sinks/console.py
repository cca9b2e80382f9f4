"""Labelled console output for monitoring running jobs."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit


def show(df: DataFrame, label: Column | str) -> None:
    """Print every row prefixed with ``label``, which distinguishes outputs that share a console.

    Rows are fetched one partition at a time, so the full result need not fit in driver memory.
    """
    header = ["output", *df.columns]
    string_columns = (
        coalesce(col(name).cast("string"), lit("NULL")) for name in df.columns
    )
    for index, row in enumerate(
        df.select(lit(label), *string_columns).toLocalIterator(prefetchPartitions=True)
    ):
        for line in (row,) if index else (header, row):
            print(
                "",
                *(cell.ljust(len(name)) for cell, name in zip(line, header)),
                "",
                sep="|",
            )


def print_texts(df: DataFrame, text_column: Column) -> None:
    """Print the non-null values of ``text_column`` verbatim, in row order.

    Tasks compress the text in batches, which are fetched one partition at a time and decompressed one
    by one. This keeps network traffic and driver memory low for repetitive text.
    """
    compressed_df = df.select(text_column).mapInArrow(_compress_batches, "run binary")
    for (payload,) in compressed_df.toLocalIterator(prefetchPartitions=True):
        print(zlib.decompress(payload).decode(errors="replace"), end="")


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0).drop_null().cast(pa.large_binary()).to_pylist()
        yield pa.record_batch({"run": [zlib.compress(b"".join(texts))]})
