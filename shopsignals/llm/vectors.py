"""Convert embedding columns to matrices and compare queries with all candidates in blocks."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, forall, lit, pmod, sequence

from shopsignals.llm.arrays import combine_chunks


def select_id_and_vector(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select only ``id`` and ``vector``, so input columns cannot collide with an operator's internal columns."""
    return df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )


def is_valid_vector() -> Column:
    """Check that a ``select_id_and_vector`` row has an id and a vector of finite numbers. Never null."""
    all_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return col("id").isNotNull() & coalesce(all_finite, lit(False))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded to ``width``."""
    vectors = combine_chunks(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


class TileGrid(NamedTuple):
    """Query and candidate blocks, hash-partitioned by ``id``. A tile pairs one block from each side."""

    query_blocks: int
    candidate_blocks: int

    @classmethod
    def of(cls, num_queries: int, num_candidates: int, block_rows: int) -> TileGrid:
        return cls(num_queries // block_rows + 1, num_candidates // block_rows + 1)

    def apply(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to the queries and the candidates of every tile; either may be empty."""
        query_tiles = _replicate_to_tiles(
            queries,
            "query_block",
            self.query_blocks,
            "candidate_block",
            self.candidate_blocks,
        )
        candidate_tiles = _replicate_to_tiles(
            candidates,
            "candidate_block",
            self.candidate_blocks,
            "query_block",
            self.query_blocks,
        )
        return query_tiles.cogroup(candidate_tiles).applyInArrow(
            lambda left, right: func(left, right), schema
        )


def _replicate_to_tiles(
    df: DataFrame,
    block_column: str,
    num_blocks: int,
    other_column: str,
    num_other_blocks: int,
):
    bucketed = df.withColumn(block_column, pmod(F.hash("id"), lit(num_blocks)))
    replicated = bucketed.withColumn(
        other_column, explode(sequence(lit(0), lit(num_other_blocks - 1)))
    )
    return replicated.toDF(*replicated.columns).groupBy(
        "query_block", "candidate_block"
    )
