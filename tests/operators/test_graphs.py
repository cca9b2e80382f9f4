from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from shopsignals.operators.graphs import connected_components, page_rank
from tests.events import rows, table


def dense_page_rank(nodes: list, weights: dict[tuple, int], iterations: int) -> dict:
    index = {node: position for position, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        matrix[index[source], index[target]] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ matrix
    return dict(zip(nodes, scores))


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1_000, leaf) for leaf in range(1_001, 1_100)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    edges += [(-2, -1), (5_000, 5_000)]
    labels = rows(
        connected_components(table(spark, "source bigint, target bigint", edges))
    )
    nodes_by_component = defaultdict(list)
    for node, component in labels:
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-3, -2, -1],
        list(range(300)),
        list(range(1_000, 1_100)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize(
    "weights",
    [
        {("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 2},
        {("a", "b"): 1, ("b", "c"): 1, ("c", "b"): 1, ("d", "a"): 1},
        {},
    ],
    ids=["dead ends", "no dead end", "no links"],
)
def test_page_rank_matches_dense_power_iteration(spark, weights):
    nodes_df = table(spark, "node string", [(node,) for node in "abcd"])
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = page_rank(
        nodes_df,
        table(spark, "source string, target string, weight bigint", edges),
        0.85,
        3,
    )
    assert dict(rows(scores_df)) == pytest.approx(
        dense_page_rank(list("abcd"), weights, 3), rel=1e-12
    )
