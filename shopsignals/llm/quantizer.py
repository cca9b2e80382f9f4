"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors (Jegou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4

_NUM_CODEWORDS = 64
_KMEANS_ITERATIONS = 8
_POINTS_PER_CENTROID = 64
_DISTANCES_PER_BATCH = 1 << 20
_CALIBRATION_PAIRS = 2048
_FIXED_POINT_SCALE = 1 << 20


@dataclass(frozen=True)
class ProductQuantizer:
    """Assigns each vector to the nearest inverted list and encodes its residual as one codeword per subspace.

    A list centre is the sum of a coarse centroid (``centroids``) and a second-level centroid (``shifts``) shared
    by all cells. A few thousand of each can be trained on a bounded sample and yield millions of lists.
    """

    centroids: np.ndarray
    shifts: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_cells: int,
        rng: np.random.Generator,
        num_shifts: int = 1,
    ) -> ProductQuantizer:
        centroids = _k_means(sample, num_cells, rng)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        shifts = (
            _k_means(residuals, num_shifts, rng)
            if num_shifts > 1
            else np.zeros_like(centroids[:1])
        )
        residuals -= shifts[_nearest_centroids(residuals, shifts)]
        return cls(
            centroids,
            shifts,
            np.stack(
                [
                    _k_means(subspace, _NUM_CODEWORDS, rng)
                    for subspace in _split_subspaces(residuals)
                ]
            ),
        )

    def centres(self, list_ids: np.ndarray | int) -> np.ndarray:
        cell_ids, shift_ids = np.divmod(list_ids, len(self.shifts))
        return self.centroids[cell_ids] + self.shifts[shift_ids]

    def nearest_lists(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ids of each vector's ``num_probes`` nearest lists, starting with its assigned list.

        Uses a beam search over the nearest cells, with a width of ``num_probes`` rounded up to a power of two.
        """
        cross_terms = 2 * self.centroids @ self.shifts.T
        list_ids = []
        beam_width = min(1 << (num_probes - 1).bit_length(), len(self.centroids))
        for batch in _split_batches(
            vectors, len(self.centroids) + beam_width * len(self.shifts)
        ):
            cell_distances = _partial_squared_distances(batch, self.centroids)
            cell_ids = _smallest_k_indices(cell_distances, beam_width)
            list_distances = (
                cross_terms[cell_ids]
                + np.take_along_axis(cell_distances, cell_ids, axis=1)[:, :, None]
            )
            list_distances += _partial_squared_distances(batch, self.shifts)[:, None]
            cell_ranks, shift_ids = np.divmod(
                _smallest_k_indices(list_distances.reshape(len(batch), -1), num_probes),
                len(self.shifts),
            )
            list_ids.append(
                np.take_along_axis(cell_ids, cell_ranks, axis=1) * len(self.shifts)
                + shift_ids
            )
        return np.concatenate(list_ids, dtype=np.int32)

    def lists_within(
        self, vectors: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return vector indices and list ids for all vector-centre pairs within ``radius``, sorted by vector index."""
        centroids = _round_to_fixed_point(self.centroids)
        shifts = _round_to_fixed_point(self.shifts)
        cross_terms = 2 * centroids @ shifts.T
        min_cross_terms = cross_terms.min(axis=1)
        batch_offset = 0
        vector_indices = [np.zeros(0, np.int64)]
        list_ids = [np.zeros(0, np.int64)]
        for batch in _split_batches(
            _round_to_fixed_point(vectors), len(centroids) + len(shifts)
        ):
            cell_distances = _partial_squared_distances(batch, centroids) + np.square(
                batch
            ).sum(axis=1, keepdims=True)
            shift_distances = _partial_squared_distances(batch, shifts)
            candidates = np.argwhere(
                cell_distances
                + min_cross_terms
                + shift_distances.min(axis=1, keepdims=True)
                <= radius**2
            )
            for rows, cell_ids in (
                pairs.T for pairs in _split_batches(candidates, len(shifts))
            ):
                list_distances = (
                    cell_distances[rows, cell_ids, None]
                    + cross_terms[cell_ids]
                    + shift_distances[rows]
                )
                matches, shift_ids = np.nonzero(list_distances <= radius**2)
                vector_indices.append(batch_offset + rows[matches])
                list_ids.append(cell_ids[matches] * len(shifts) + shift_ids)
            batch_offset += len(batch)
        return np.concatenate(vector_indices), np.concatenate(list_ids, dtype=np.int32)

    def are_within(
        self, vectors: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of the vector (row) and list (column) pairs that ``lists_within`` would match."""
        cell_ids, shift_ids = np.divmod(list_ids, len(self.shifts))
        vectors = _round_to_fixed_point(vectors)
        centres = _round_to_fixed_point(
            self.centroids[cell_ids]
        ) + _round_to_fixed_point(self.shifts[shift_ids])
        return (
            _partial_squared_distances(vectors, centres)
            + np.square(vectors).sum(axis=1, keepdims=True)
            <= radius**2
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes (one byte per vector and subspace) and each vector's L2 reconstruction error."""
        subspaces = _split_subspaces(vectors - self.centres(list_ids))
        codes = [
            _nearest_centroids(subspace, codebook)
            for subspace, codebook in zip(subspaces, self.codebooks)
        ]
        errors = np.hstack(
            [
                subspace - codebook[code]
                for subspace, codebook, code in zip(subspaces, self.codebooks, codes)
            ]
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(errors, axis=1)

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances from one list's codes (rows) to queries (columns) by table lookup."""
        residuals = queries - self.centres(list_id)
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subspace, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            distances += np.ascontiguousarray(
                _partial_squared_distances(subspace, codebook).T
            )[code]
        return distances

    def probes_for(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate how many lists to probe to reach ``recall`` on worst-case pairs, those at exactly ``cosine``."""

        def sample_vectors() -> np.ndarray:
            return sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]

        def perturb(vectors: np.ndarray) -> np.ndarray:
            # Perturb along the directions in which the data varies, since that is how real neighbours differ.
            direction = (
                sample_vectors()
                - sample_vectors()
                + rng.normal(0, 1e-3, vectors.shape).astype(np.float32)
            )
            direction -= vectors * (direction * vectors).sum(axis=1, keepdims=True)
            return cosine * vectors + (
                1 - cosine**2
            ) ** 0.5 * direction / np.linalg.norm(direction, axis=1, keepdims=True)

        # Training vectors are closer to the centroids than unseen ones, so perturb both sides of each pair.
        left = perturb(sample_vectors())
        right, num_probes = perturb(left), 1
        while True:
            left_lists = self.nearest_lists(left, num_probes)
            right_lists = self.nearest_lists(right, num_probes)
            recall_curve = np.logical_or.accumulate(
                (left_lists == right_lists[:, :1]) | (right_lists == left_lists[:, :1]),
                axis=1,
            ).mean(axis=0)
            if recall_curve[-1] >= recall:
                return (
                    max(int(np.searchsorted(recall_curve, recall)), num_probes // 2) + 1
                )
            num_probes *= 2


def _split_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, points.shape[1] // SUBSPACE_WIDTH, axis=1)


def _split_batches(points: np.ndarray, distances_per_point: int) -> list[np.ndarray]:
    batch_size = _DISTANCES_PER_BATCH // distances_per_point + 1
    return [
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    ]


def _round_to_fixed_point(points: np.ndarray) -> np.ndarray:
    """Round so that dot products are exact and all tasks compute the same distance regardless of summation order."""
    return np.rint(points.astype(np.float64) * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of up to ``k`` smallest values in each row, in ascending order of value."""
    columns = np.argpartition(values, min(k, values.shape[1]) - 1)[:, :k]
    return np.take_along_axis(
        columns,
        np.take_along_axis(values, columns, axis=1).argsort(kind="stable"),
        axis=1,
    )


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, omitting each point's own squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _partial_squared_distances(batch, centroids).argmin(axis=1)
            for batch in _split_batches(points, len(centroids))
        ]
    )


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    points = points[rng.permutation(len(points))[: num_clusters * _POINTS_PER_CENTROID]]
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
