"""Bitmaps stored as rows of 64-bit words.

A bitmap has one ``(word, bits)`` row per non-zero word. It is compact when sparse, needs at most
one row per 64 bits when dense, and is partitioned like any other table. Bitmaps are merged with
``bit_or``, so adding a member is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, call_function, col, lit, shiftright


def build_bitmaps(
    df: DataFrame, offset_column: str, *group_by: Column | str
) -> DataFrame:
    """Build one bitmap per group, setting the bit at each row's ``offset_column``."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col(offset_column) % 64).cast("int")
    )
    return df.groupBy(*group_by, shiftright(offset_column, 6).alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )


def merge_bitmaps(bitmaps: DataFrame, *group_by: Column | str) -> DataFrame:
    """Return the union of the bitmaps in each group."""
    return bitmaps.groupBy(*group_by, "word").agg(bit_or("bits").alias("bits"))


def count_bits(bits: Column | str = "bits") -> Column:
    """Return an aggregate expression that counts the set bits in a group's words."""
    return F.sum(bit_count(bits))
