"""A stateful scan over per-timestamp summaries, for rules that window functions cannot express.

Some rules are inherently sequential: where a burst starts depends on where the previous one started.
Callers first aggregate events to one row per key and timestamp, so a key's row count is bounded by
its time range and not by its event volume. They then split each key into *segments* wherever nothing
is pending. Almost all segments are *simple*: they contain no timeout and can be evaluated with column
expressions. Only the remaining *stateful* segments are streamed through Python, each independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SEGMENT_COLUMN = "_stretch"

_BATCH_ROWS = 10_000


def split_segments(
    summaries: DataFrame, keys: Sequence[str], order: Sequence[str], expires_at: Column
) -> tuple[DataFrame, DataFrame]:
    """Add ``SEGMENT_COLUMN`` and return the rows of simple (no timeout) and stateful segments, in that order.

    The first ``order`` column is the time. ``expires_at`` is the latest time a row may stay pending, or null.
    """
    time = col(order[0])
    key_window = Window.partitionBy(*keys).orderBy(*order)
    continues_segment = time <= F.max(expires_at).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_window = Window.partitionBy(*keys, SEGMENT_COLUMN)
    segmented = (
        summaries.withColumn(
            SEGMENT_COLUMN, when(~continues_segment.eqNullSafe(True), time)
        )
        .withColumn(
            SEGMENT_COLUMN,
            F.max(SEGMENT_COLUMN).over(
                key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .withColumn(
            "_is_chain",
            (
                F.min(expires_at).over(segment_window)
                < F.max(time).over(segment_window)
            ).eqNullSafe(True),
        )
    )
    return segmented.where(~col("_is_chain")).drop("_is_chain"), segmented.where(
        "_is_chain"
    ).drop("_is_chain")


def stateful_scan(
    summaries: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scan_fn: Callable[[Iterator[tuple]], Iterator[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Apply the generator ``scan_fn`` to each key's rows, sorted by ``order``.

    ``scan_fn`` takes tuples of the non-key columns and yields tuples matching the schema
    ``output_ddl``. The result has the key columns followed by those columns.
    """
    num_keys = len(keys)
    keys_first_df = summaries.select(
        *keys, *(name for name in summaries.columns if name not in keys)
    )
    schema = StructType(
        keys_first_df.schema.fields[:num_keys] + StructType.fromDDL(output_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            key + result
            for key, group in groupby(rows, lambda row: row[:num_keys])
            for result in scan_fn(row[num_keys:] for row in group)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return (
        keys_first_df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(scan_partition, schema)
    )
