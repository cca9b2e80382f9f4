"""Iterative graph algorithms over edge tables with the columns ``source`` and ``target``.

Each iteration uses only joins and partial aggregations, so high-degree nodes are split across
tasks. Lineage is truncated by writing to the shared scratch directory.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from shopsignals.operators.joins import lookup_join
from shopsignals.workspace import materialize

_CHECKPOINT_INTERVAL = 5
_SHARED_SCORE_ID = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another; the component id is one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the lowest-hash
    node in its neighbourhood, and the edges are relabelled to match. The graph shrinks by a constant factor
    each time, so even a long chain takes a logarithmic number of progressively cheaper iterations.
    """
    source, target = col("source"), col("target")
    mappings: list[DataFrame] = []
    for iteration in count():
        undirected = edges.select(
            least(source, target).alias("source"),
            greatest(source, target).alias("target"),
        )
        edges = materialize(
            undirected.filter(source != target).distinct(), "component-edges"
        )
        if edges.isEmpty():
            break
        hashes = [xxhash64(lit(iteration), endpoint) for endpoint in (source, target)]
        candidates = edges.select(
            explode(array(source, target)).alias("node"),
            when(hashes[0] < hashes[1], source).otherwise(target).alias("offer"),
            least(*hashes).alias("hash"),
        )
        mapping = candidates.groupBy("node").agg(
            min_by("offer", "hash").alias("component")
        )
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            relabelled = lookup_join(edges, mapping.toDF(endpoint, "moved"), [endpoint])
            edges = relabelled.drop(endpoint).withColumnRenamed("moved", endpoint)

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Return ``node`` and ``score`` after a fixed number of PageRank iterations over edges with a ``weight``.

    Each score is the sum of a per-node term and a term shared by all nodes, which comes from
    teleportation and dangling nodes. The shared term is stored on one virtual node, so each iteration
    is a single join and sum on integer keys, with no global aggregate in between.
    """
    node_ids = materialize(
        nodes.withColumn("id", monotonically_increasing_id()), "rank-nodes"
    )
    num_nodes = max(node_ids.count(), 1)
    partial_scores = node_ids.sparkSession.range(
        _SHARED_SCORE_ID, _SHARED_SCORE_ID + 1, 1, 1
    ).withColumn("part", lit(1 / num_nodes))

    node_transitions = materialize(
        _transition_probabilities(node_ids, edges, num_nodes), "rank-links"
    )
    # Every node propagates the shared term, so its weight to a target is the sum of all incoming probabilities.
    incoming = node_transitions.select("target", "share").union(
        partial_scores.select("id", lit(0.0))
    )
    shared_transitions = incoming.groupBy(
        lit(_SHARED_SCORE_ID).alias("id"), "target"
    ).agg(F.sum("share").alias("share"))
    transitions = materialize(
        node_transitions.unionByName(shared_transitions), "rank-links"
    )

    teleport = when(
        col("target") == _SHARED_SCORE_ID, (1 - damping) / num_nodes
    ).otherwise(0.0)
    incoming_score = F.sum(col("share") * col("part"))
    for iteration in range(1, iterations + 1):
        contributions = lookup_join(transitions, partial_scores, ["id"], "inner")
        partial_scores = (
            contributions.groupBy("target")
            .agg(teleport + damping * incoming_score)
            .toDF("id", "part")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            partial_scores = materialize(partial_scores, "rank-parts")

    shared_score = (
        partial_scores.filter(col("id") == _SHARED_SCORE_ID).select("part").scalar()
    )
    return node_ids.join(partial_scores, "id", "left").select(
        "node", (coalesce("part", lit(0.0)) + shared_score).alias("score")
    )


def _transition_probabilities(
    node_ids: DataFrame, edges: DataFrame, size: int
) -> DataFrame:
    """Return the transition probability (``share``) from ``id`` to ``target``; it is uniform for dangling nodes."""
    edges = materialize(edges, "rank-edges")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    sources = node_ids.toDF("source", "id").join(out_weights, "source", "left")
    transitions = (
        lookup_join(edges, sources, ["source"])
        .join(node_ids.toDF("target", "target_id"), "target")
        .select(
            "id",
            col("target_id").alias("target"),
            (col("weight") / col("total")).alias("share"),
        )
    )
    return transitions.union(
        sources.filter(col("total").isNull()).select(
            "id", lit(_SHARED_SCORE_ID), lit(1 / size)
        )
    )
