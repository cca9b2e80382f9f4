"""Aggregate the links found across tasks into a link count and a connected component for each linked row.

Tasks do not emit pairs. Each task emits one summary per linked row, with its local link count and the
smallest id in its local component. Only rows with different roots in different tasks add edges to the
global graph, so the graph stays small even for a fully connected cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode

from shopsignals.operators.graphs import connected_components
from shopsignals.operators.joins import lookup_join
from shopsignals.workspace import materialize, materialize_result

SUMMARY_SCHEMA = "row long, n_links long, root long"


def summarize_links(
    members: pa.Table, pairs: list[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Aggregate linked pairs of indices into ``members`` to ``SUMMARY_SCHEMA`` rows.

    Each member is keyed by ``row`` and represents ``copies`` duplicate rows, whose smallest id is ``id``.
    """
    left, right = (
        np.concatenate([np.zeros(0, np.int64), *(pair[side] for pair in pairs)])
        for side in (0, 1)
    )
    copies = members["copies"].to_numpy()
    ids = members["id"].to_numpy()
    counts = np.zeros(len(members), np.int64)
    np.add.at(counts, left, copies[right])
    np.add.at(counts, right, copies[left])
    roots = _find_component_roots(len(members), left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table(
        {"row": members["row"], "n_links": counts, "root": min_ids[roots]}
    ).filter(counts > 0)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge per-task summaries into ``row``, ``n_links`` and ``component_id`` (the component's smallest id)."""
    aggregates = (
        F.sum("n_links").alias("n_links"),
        F.min("root").alias("node"),
        collect_set("root").alias("roots"),
    )
    linked_rows = materialize(summaries.groupBy("row").agg(*aggregates), "linked-rows")
    edges = linked_rows.select(
        col("node").alias("source"), explode("roots").alias("target")
    )
    nodes = materialize_result(
        linked_rows.sparkSession, lambda: connected_components(edges), "linked-roots"
    )
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    labeled_rows = lookup_join(
        linked_rows, lookup_join(nodes, min_ids, ["component"]), ["node"]
    )
    return labeled_rows.select(
        "row", "n_links", coalesce("smallest", "node").alias("component_id")
    )


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find with pointer jumping."""
    parents = np.arange(size)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return parents
