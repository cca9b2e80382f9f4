from __future__ import annotations

import math

import numpy as np
import pytest

from shopsignals.llm.embedding_dedup import link_embeddings, measure_recall
from shopsignals.llm.quantizer import ProductQuantizer
from shopsignals.llm.top_k import top_k
from tests.llm.corpus import (
    connected_components,
    make_df,
    sorted_tuples,
    with_conflicting_columns,
)

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf]]


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>", rows),
        "id vector row low score list",
    )


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def quantize_valid_rows(rows: list[tuple]) -> list[tuple]:
        rows = [
            (id_, vector)
            for id_, vector in rows
            if id_ is not None
            and not any(vector is invalid for invalid in INVALID_VECTORS)
        ]
        return [(id_, [math.floor(1024 * x) for x in vector]) for id_, vector in rows]

    results = []
    valid_candidates = quantize_valid_rows(candidates)
    for query_id, query in dict(quantize_valid_rows(queries)).items():
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in valid_candidates
            if id_ != query_id
        )
        results += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scores[:k], 1)
        ]
    return sorted_tuples(results)


@pytest.mark.parametrize(
    "size, k, options",
    [
        (1, 10, {}),
        (1, 150, {"bins": 64, "block_rows": 25}),
        (2e4, 500, {"bins": 1 << 15}),
    ],
)
def test_top_k_matches_brute_force(spark, size, k, options):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(200, 6)) * size).tolist()
    vectors += [vectors[0]] * 100 + [
        [0.0] * 6,
        [],
        [1.5, -2.0],
        [-1e-9] * 6,
        [6.0 * size] * 6,
        [5.0 * size + 0.001] * 6,
        *INVALID_VECTORS,
    ]
    rows = list(zip((rng.permutation(len(vectors)) - 50).tolist(), vectors))
    rows += [rows[1], (None, vectors[0])]
    queries = rows[:20] + rows[-15:]
    result_df = top_k(
        make_embeddings_df(spark, queries),
        make_embeddings_df(spark, rows),
        k,
        **options,
    )
    assert sorted_tuples(result_df.collect()) == brute_force_top_k(queries, rows, k)


def test_top_k_handles_empty_inputs_and_self_matches(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert (
        top_k(empty_df, single_row_df).isEmpty()
        and top_k(single_row_df, empty_df).isEmpty()
        and top_k(single_row_df, single_row_df).isEmpty()
    )
    assert sorted_tuples(
        top_k(single_row_df, single_row_df, skip_own_id=False).collect()
    ) == [(1, 1, 1, 1024**2)]


def test_top_k_raises_on_score_overflow(spark):
    large_values_df = make_embeddings_df(spark, [(1, [1e30]), (2, [1e30])])
    with pytest.raises(ValueError, match="overflow"):
        top_k(large_values_df, large_values_df)


def make_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return (
        unit_vectors * cosines[:, None]
        + l2_normalize(orthogonal) * np.sqrt(1 - cosines**2)[:, None]
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_components(
    ids: list[int], vectors: np.ndarray
) -> tuple[list[int], list[int]]:
    return connected_components(
        ids,
        np.argwhere(
            np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9, 1)
        ).tolist(),
    )


@pytest.mark.parametrize("list_rows", [1_500, 4], ids=["whole cells", "divided cells"])
def test_high_recall_near_threshold_without_false_positives(spark, list_rows):
    rng = np.random.default_rng(6)
    originals = l2_normalize(rng.normal(size=(1_500, 48)))
    vectors = np.vstack(
        [
            originals,
            3
            * make_vectors_at_cosine(
                rng, originals, rng.uniform(0.89, 0.92, len(originals))
            ),
        ]
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    linked_df = link_embeddings(embeddings_df, sample_rows=1_000, list_rows=list_rows)
    actual = linked_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    expected = np.array(brute_force_components(list(range(len(vectors))), vectors)[1])
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()
    assert (
        measure_recall(embeddings_df, linked_df, every=3, block_rows=700)
        == actual[::3].sum() / expected[::3].sum()
    )


def test_skewed_inverted_list_is_split_without_missing_or_duplicate_links(spark):
    rng = np.random.default_rng(7)
    background = l2_normalize(rng.normal(size=(300, 30)))
    near_duplicates = make_vectors_at_cosine(
        rng, np.tile(background[0], (200, 1)), rng.uniform(0.93, 0.99, 200)
    )
    vectors = np.vstack(
        [background, near_duplicates, np.tile(near_duplicates[0], (100, 1))]
    )
    ids = rng.permutation(len(vectors)).tolist()
    linked_df = link_embeddings(
        make_embeddings_df(spark, zip(ids, vectors.tolist())),
        recall=1.0,
        sample_rows=48,
        slice_rows=60,
    )
    labels, link_counts = brute_force_components(ids, vectors)
    assert sorted_tuples(linked_df.collect()) == sorted_tuples(
        zip(ids, link_counts, labels, np.equal(ids, labels).tolist())
    )


@pytest.mark.parametrize(
    "size, cosines, options",
    [
        (30_000, (0.96, 0.999), {}),
        (6_000, (0.92, 0.96), {}),
        (6_000, (0.96, 0.999), {"list_rows": 10}),
    ],
    ids=["all linked", "partly linked", "divided cells"],
)
def test_high_recall_on_large_near_duplicate_cluster(spark, size, cosines, options):
    rng = np.random.default_rng(10)
    background = l2_normalize(rng.normal(size=(size - size // 3, 32)))
    near_duplicates = make_vectors_at_cosine(
        rng, np.tile(background[0], (size // 3, 1)), rng.uniform(*cosines, size // 3)
    )
    vectors = np.vstack([background, near_duplicates])
    linked_df = link_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())), **options
    )
    actual = linked_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    expected = np.concatenate(
        [
            (batch @ vectors.T >= 0.9).sum(axis=1) - 1
            for batch in np.array_split(vectors, 300)
        ]
    )
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.99


@pytest.mark.parametrize("divisions", [1, 5])
def test_lists_within_returns_all_inverted_lists_in_radius(divisions):
    rng = np.random.default_rng(11)
    unit_vectors = l2_normalize(rng.normal(size=(30_000, 4))).astype(np.float32)
    quantizer = ProductQuantizer.fit(unit_vectors, 40, rng, divisions)
    in_radius = quantizer.are_within(unit_vectors, np.arange(40 * divisions), 0.45)
    assert in_radius.any() and np.array_equal(
        quantizer.lists_within(unit_vectors, 0.45), np.nonzero(in_radius)
    )


def test_link_embeddings_handles_edge_case_vectors(spark):
    singletons = [
        *enumerate([*INVALID_VECTORS, [], [0.0, -0.0], [0.0, -0.0]], 10),
        (None, [1.0, 0.0]),
        (5, [-1.0, 0.0]),
    ]
    near_duplicates = [(2, [1.0]), (2, [1.0]), (3, [1e300, 1e299]), (1, [1e-300, 0.0])]
    expected = [(id_, 0, id_, True) for id_, _ in singletons] + [
        (id_, 3, 1, id_ == 1) for id_, _ in near_duplicates
    ]
    assert sorted_tuples(
        link_embeddings(
            make_embeddings_df(spark, singletons + near_duplicates)
        ).collect()
    ) == sorted_tuples(expected)
    assert link_embeddings(make_embeddings_df(spark, [])).isEmpty()


def test_subdivided_cells_need_fewer_comparisons_for_same_recall():
    rng = np.random.default_rng(9)
    sample, unit_vectors = (
        l2_normalize(rng.normal(size=(size, 32))).astype(np.float32)
        for size in (512, 5_000)
    )

    def count_comparisons(divisions: int) -> int:
        quantizer = ProductQuantizer.fit(sample, 32, rng, divisions)
        probes = quantizer.nearest_lists(
            unit_vectors, quantizer.probes_for(sample, 0.9, 0.99, rng)
        )
        return np.bincount(probes[:, 0], minlength=32 * divisions)[probes].sum()

    assert count_comparisons(32) < count_comparisons(1) / 3


@pytest.mark.parametrize("divisions", [1, 3])
def test_approximate_distances_are_within_quantization_error(divisions):
    rng = np.random.default_rng(8)
    unit_vectors = l2_normalize(rng.normal(size=(600, 16))).astype(np.float32)
    quantizer = ProductQuantizer.fit(unit_vectors, 4, rng, divisions)
    members = unit_vectors[quantizer.nearest_lists(unit_vectors, 1)[:, 0] == 2]
    codes, errors = quantizer.encode(members, np.full(len(members), 2))
    approx_distances = np.sqrt(
        np.maximum(quantizer.squared_distances(2, codes, unit_vectors), 0)
    )
    assert (
        np.abs(
            approx_distances - np.linalg.norm(members[:, None] - unit_vectors, axis=2)
        )
        <= errors[:, None] + 1e-4
    ).all()
    assert errors.mean() < 0.5
