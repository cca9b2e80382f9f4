"""Exact top-k inner product search by distributed histogram selection.

Every query is scored against every candidate, but the full score matrix is never shuffled. Tasks emit
histograms, which are summed to find the bin containing each query's kth score, and the next pass subdivides
that bin. Once the kth score is known, a final pass emits only the top candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    size,
    sqrt,
)

from shopsignals.llm.vectors import (
    TileGrid,
    select_id_and_vector,
    is_valid_vector,
    to_padded_matrix,
)

_HISTOGRAM_SCHEMA = "id long, wanted long, low long, high long, count long"
_TOP_CANDIDATES_SCHEMA = "query_id long, vec_id long, score long"
_SCORES_PER_BATCH = 1 << 20
_MAX_SCORE = 1 << 61
_MAX_EXACT_DOUBLE = 1 << 53


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    bins: int = 2048,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Components are quantized to ``floor(scale * x)``, and the score is the exact integer inner product. Ties are
    broken by the smaller id. With ``skip_own_id``, candidates with the same id as the query are excluded.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate candidates can occupy several ranks; queries are deduplicated by id, keeping the
    minimum vector. Other columns are ignored. Raises ``ValueError`` if the vectors are so large that a score
    might not fit in 62 bits. ``bins`` and ``block_rows`` do not affect the result.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    queries, candidates = (
        select_id_and_vector(df, id_column, vector_column).filter(is_valid_vector())
        for df in (queries, candidates)
    )
    query_stats = _compute_vector_stats(queries, scale)
    candidate_stats = _compute_vector_stats(candidates, scale)
    if not query_stats.length * candidate_stats.length < _MAX_SCORE:
        raise ValueError(
            f"scores would overflow at scale {scale}; choose a smaller one"
        )
    score_bound = math.ceil(query_stats.length * candidate_stats.length * (1 + 1e-9))
    scorer = _Scorer(
        scale,
        max(query_stats.width, candidate_stats.width),
        score_bound,
        bins,
        skip_own_id,
    )
    grid = TileGrid.of(query_stats.rows, candidate_stats.rows, block_rows)

    # Invariant: each query's kth score lies in [low, high], and `wanted` is its descending rank within that range.
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    initial_state = {"low": -score_bound, "high": score_bound, "wanted": k}
    state_df = queries.withColumns(
        {name: lit(value).cast("long") for name, value in initial_state.items()}
    )
    range_size = 2 * score_bound + 1
    while range_size > 1:
        state_df = queries.join(
            _find_kth_score_bin(
                grid.apply(state_df, candidates, scorer.histograms, _HISTOGRAM_SCHEMA)
            ),
            "id",
        )
        range_size = -(-range_size // bins)

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_candidates_df = grid.apply(
        state_df, candidates, scorer.winners, _TOP_CANDIDATES_SCHEMA
    )
    return top_candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _compute_vector_stats(vectors: DataFrame, scale: float) -> Row:
    """Return the count (``rows``), maximum dimension (``width``) and a bound on the quantized L2 norm (``length``)."""
    squared_norm = aggregate(
        "vector",
        lit(0.0),
        lambda acc, x: acc + (F.abs(x.cast("double") * scale) + 1) ** 2,
    )
    return vectors.agg(
        count("*").alias("rows"),
        coalesce(F.max(size("vector")), lit(0)).alias("width"),
        coalesce(sqrt(F.max(squared_norm)), lit(0.0)).alias("length"),
    ).first()


def _find_kth_score_bin(histograms: DataFrame) -> DataFrame:
    bin_counts_df = histograms.groupBy("id", "wanted", "low", "high").agg(
        F.sum("count").alias("count")
    )
    count_above = F.sum("count").over(
        Window.partitionBy("id").orderBy(desc("low"))
    ) - col("count")
    top_bins_df = bin_counts_df.withColumn(
        "wanted", col("wanted") - count_above
    ).filter(col("wanted") > 0)
    return top_bins_df.groupBy("id").agg(
        *(F.min(name).alias(name) for name in ("low", "high", "wanted"))
    )


@dataclass(frozen=True)
class _Scorer:
    scale: float
    width: int
    bound: int
    bins: int
    skip_own_id: bool

    def histograms(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return a tile's histogram bins down to its local kth score; the global kth score cannot be lower."""
        results = []
        for (query_ids, low, high, target_rank), scores in self._scores(
            queries, candidates
        ):
            bin_width = (high - low) // self.bins + 1
            rows, columns = np.nonzero(
                (scores >= low[:, None]) & (scores <= high[:, None])
            )
            flat_indices = (
                rows * self.bins
                + (high[rows] - scores[rows, columns]) // bin_width[rows]
            )
            counts = np.bincount(
                flat_indices, minlength=len(query_ids) * self.bins
            ).reshape(-1, self.bins)
            rows, bin_indices = np.nonzero(
                (counts > 0) & (counts.cumsum(axis=1) - counts < target_rank[:, None])
            )
            upper_bounds = high[rows] - bin_indices * bin_width[rows]
            lower_bounds = np.maximum(upper_bounds - bin_width[rows] + 1, low[rows])
            results.append(
                [
                    query_ids[rows],
                    target_rank[rows],
                    lower_bounds,
                    upper_bounds,
                    counts[rows, bin_indices],
                ]
            )
        return _concat_to_table(results, "id", "wanted", "low", "high", "count")

    def winners(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return a tile's candidates that score above the kth score, plus at most ``wanted`` ties per query."""
        candidates = candidates.sort_by("id")
        results = []
        for (query_ids, kth_score, _, max_ties), scores in self._scores(
            queries, candidates
        ):
            is_tied = scores == kth_score[:, None]
            rows, columns = np.nonzero(
                (scores > kth_score[:, None])
                | is_tied & (is_tied.cumsum(axis=1) <= max_ties[:, None])
            )
            results.append(
                [
                    query_ids[rows],
                    candidates["id"].to_numpy()[columns],
                    scores[rows, columns],
                ]
            )
        return _concat_to_table(results, "query_id", "vec_id", "score")

    def _scores(
        self, queries: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        candidate_matrix = self._integers(candidates).T
        candidate_ids = candidates["id"].to_numpy()
        batch_size = _SCORES_PER_BATCH // max(len(candidates), self.bins) + 1
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            state = [batch[name].to_numpy() for name in ("id", "low", "high", "wanted")]
            scores = (self._integers(batch) @ candidate_matrix).astype(np.int64)
            if self.skip_own_id:
                scores[state[0][:, None] == candidate_ids] = -self.bound - 1
            yield state, scores

    def _integers(self, table: pa.Table) -> np.ndarray:
        """Quantize the vectors. Doubles multiply much faster, so use them whenever every partial sum stays exact."""
        quantized = np.floor(to_padded_matrix(table["vector"], self.width) * self.scale)
        return (
            quantized if self.bound < _MAX_EXACT_DOUBLE else quantized.astype(np.int64)
        )


def _concat_to_table(batches: list[list[np.ndarray]], *column_names: str) -> pa.Table:
    return pa.table(
        list(
            np.concatenate(
                [np.zeros((len(column_names), 0), np.int64), *batches], axis=1
            )
        ),
        names=column_names,
    )
