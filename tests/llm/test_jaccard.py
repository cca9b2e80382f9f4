from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shopsignals.llm.arrays import lengths_to_offsets
from shopsignals.llm.jaccard import drop_near_duplicates, jaccard_join
from shopsignals.llm.signature_tree import (
    TokenSets,
    find_candidate_leaf_pairs,
    find_similar_pairs,
)
from tests.llm.corpus import (
    connected_components,
    make_documents_df,
    apply_random_edits,
    sorted_tuples,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(
    rows: list[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    ids = [row[0] for row in rows]
    shingle_sets = [build_shingles(row[1]) for row in rows]
    valid_indices = [
        index
        for index in range(len(rows))
        if shingle_sets[index] and ids[index] is not None
    ]
    edges = (
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], threshold_percent)
    )
    return sorted_tuples(
        zip(ids, map(len, shingle_sets), *connected_components(ids, edges))
    )


def meets_jaccard_threshold(left: set, right: set, threshold_percent: int) -> bool:
    overlap = len(left & right)
    return 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    base_doc, shared_prefix, chained_doc, long_doc = (
        words(rng, 120),
        words(rng, 60),
        words(rng, 150),
        words(rng, 30_000),
    )
    texts = [apply_random_edits(rng, base_doc, rng.randint(0, 4)) for _ in range(150)]
    texts += [shared_prefix + words(rng, rng.randint(0, 12)) for _ in range(60)]
    texts += [chained_doc := apply_random_edits(rng, chained_doc, 2) for _ in range(40)]
    for _ in range(40):
        original = words(rng, rng.randint(1, 80))
        texts += [original, apply_random_edits(rng, original, 1), words(rng, 30)]
    texts = [
        " ".join(text)
        for text in [*texts, long_doc, apply_random_edits(rng, long_doc, 50)]
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "Ab",
        "aB\x0b",
        "a b",
        "a  B",
        "b a",
        "É",
        "é",
        "a\xa0b",
        "a\0",
        "a",
        "x " * 50,
        "x " * 9,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, rows[0], rows[-1], (None, texts[0]), (2**63 - 1, texts[1])]


@pytest.mark.parametrize(
    "width, percent, sizes",
    [
        (3, 90, {}),
        (5, 80, {"block_bytes": 30_000, "slice_shingles": 16_000}),
        (1, 100, {}),
    ],
)
def test_link_counts_and_components_match_brute_force(spark, width, percent, sizes):
    rows = make_edge_case_corpus()
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "block row size class group n_links"
    )
    assert sorted_tuples(
        jaccard_join(docs, width, percent / 100, **sizes).collect()
    ) == brute_force_clusters(rows, width, percent)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_document_per_cluster(
    spark,
):
    rows = [
        (3, "a b c d e f g h"),
        (5, "a b c d e f g h i"),
        (7, "a b c d e f g"),
        (7, "a b c d e f g"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (8, None), (9, None), (None, "a")]),
        "doc component_id",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_tuples(deduplicated_df.select("doc_id").collect()) == sorted_tuples(
        [(3,), (7,), (8,), (9,), (None,)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert sorted_tuples(
        jaccard_join(make_documents_df(spark, rows)).collect()
    ) == brute_force_clusters(rows, 5, 80)


def make_token_sets(sets: list) -> TokenSets:
    sizes = np.array([len(tokens) for tokens in sets])
    return TokenSets.of(
        np.concatenate([sorted(tokens) for tokens in sets]),
        lengths_to_offsets(sizes),
        sizes,
    )


def test_tree_traversal_finds_each_similar_pair_once():
    rng = random.Random(2)
    sets = [
        set(rng.sample(range(base, base + 12), rng.randint(1, 12)))
        for base in sorted(rng.choices(range(60), k=300))
    ]
    tree = make_token_sets(sets).tree(0, len(sets))
    actual_pairs = [
        pair
        for left, right in find_similar_pairs(tree, tree, Fraction(3, 5))
        for pair in zip(left, right)
    ]
    assert sorted(actual_pairs) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], 60)
    ]


@pytest.mark.parametrize(
    "family",
    [lambda n: range(100 * n, 100 * n + 20), lambda n: range(2**n)],
    ids=["tokens", "sizes"],
)
def test_prunes_nodes_with_insufficient_overlap(family):
    tree = make_token_sets(
        [family(index) for index in range(8) for _ in range(32)]
    ).tree(0, 256)
    assert [
        (left.first, right.first)
        for left, right in find_candidate_leaf_pairs(tree, tree, Fraction(4, 5))
    ] == [(start, start) for start in range(0, 256, 32)]
