"""Signature trees for finding similar pairs among a task's token sets without an all-pairs comparison.

Each node stores the bitwise OR of its sets' token bitmaps and their minimum and maximum size. Every token
maps to a unique bit, so the number of bits two nodes share is an upper bound on the overlap of any two
sets in their subtrees, and the number of bits two sets share is their exact overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from shopsignals.llm.arrays import lengths_to_offsets, offsets_to_parent_indices

_SETS_PER_LEAF = 32
_FAN_OUT = 4
_WORDS_PER_BATCH = 512


class Leaf(NamedTuple):
    """Bitmaps of consecutive sets starting at index ``first``, storing only the 64-bit ``words`` that are in use."""

    first: int
    sizes: np.ndarray
    words: np.ndarray
    bitmaps: np.ndarray


class Node(NamedTuple):
    signature: np.ndarray
    smallest: int
    largest: int
    children: tuple = ()
    leaf: Leaf | None = None


class TokenSets(NamedTuple):
    """Set ``i`` has ``sizes[i]`` tokens; those it shares with other sets are ``bits[offsets[i]:offsets[i + 1]]``."""

    bits: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> TokenSets:
        """Assign bits to shared tokens in order of first occurrence, so adjacent sets span few 64-bit words."""
        _, first_indices, codes, counts = np.unique(
            tokens, return_index=True, return_inverse=True, return_counts=True
        )
        is_first_occurrence = np.zeros(len(tokens), bool)
        is_first_occurrence[first_indices[counts > 1]] = True
        is_shared = counts[codes] > 1
        return cls(
            (np.cumsum(is_first_occurrence) - 1)[first_indices[codes[is_shared]]],
            lengths_to_offsets(is_shared)[offsets],
            sizes,
        )

    def leaf(self, start: int, end: int) -> Leaf:
        bits = self.bits[self.offsets[start] : self.offsets[end]]
        words, columns = np.unique(bits >> 6, return_inverse=True)
        bitmaps = np.zeros((end - start, len(words)), np.uint64)
        flat_indices = (
            offsets_to_parent_indices(self.offsets[start : end + 1]) * len(words)
            + columns
        )
        np.add.at(
            bitmaps.reshape(-1),
            flat_indices,
            np.uint64(1) << (bits & 63).astype(np.uint64),
        )
        return Leaf(start, self.sizes[start:end], words, bitmaps)

    def tree(self, start: int, end: int) -> Node:
        """Build a tree over sets ``start:end`` and return its root. Pruning works best if similar sets are adjacent."""
        num_words = self.bits.max(initial=0) // 64 + 1
        level = []
        for group_start in range(start, end, _SETS_PER_LEAF):
            leaf = self.leaf(group_start, min(group_start + _SETS_PER_LEAF, end))
            signature = np.zeros(num_words, np.uint64)
            signature[leaf.words] = np.bitwise_or.reduce(leaf.bitmaps)
            level.append(
                Node(signature, int(leaf.sizes.min()), int(leaf.sizes.max()), leaf=leaf)
            )
        while len(level) > 1:
            level = [
                _build_parent_node(level[group_start : group_start + _FAN_OUT])
                for group_start in range(0, len(level), _FAN_OUT)
            ]
        return level[0]


def meets_jaccard_threshold(overlap, left_size, right_size, threshold: Fraction):
    """Check whether sets with the given sizes and overlap meet the Jaccard ``threshold``, using exact arithmetic."""
    return (
        overlap * threshold.denominator
        >= (left_size + right_size - overlap) * threshold.numerator
    )


def find_similar_pairs(
    left_root: Node, right_root: Node, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of similar sets across two trees, once per pair. Pass the same tree twice for a self-join."""
    for left, right in find_candidate_leaf_pairs(left_root, right_root, threshold):
        is_similar = meets_jaccard_threshold(
            _count_overlaps(left, right), left.sizes[:, None], right.sizes, threshold
        )
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if left is right else is_similar
        )
        yield rows + left.first, columns + right.first


def find_candidate_leaf_pairs(
    left: Node, right: Node, threshold: Fraction
) -> Iterator[tuple[Leaf, Leaf]]:
    """Traverse both trees together, pruning node pairs whose maximum possible overlap cannot meet the threshold."""
    max_overlap = min(
        int(np.bitwise_count(left.signature & right.signature).sum()),
        left.largest,
        right.largest,
    )
    if not meets_jaccard_threshold(
        max_overlap,
        max(left.smallest, max_overlap),
        max(right.smallest, max_overlap),
        threshold,
    ):
        return
    if left.leaf and right.leaf:
        yield left.leaf, right.leaf
        return
    for index, left_child in enumerate(left.children or [left]):
        for right_child in right.children[index if left is right else 0 :] or [right]:
            yield from find_candidate_leaf_pairs(left_child, right_child, threshold)


def _build_parent_node(children: list[Node]) -> Node:
    signature = np.bitwise_or.reduce([child.signature for child in children])
    min_size = min(child.smallest for child in children)
    max_size = max(child.largest for child in children)
    return Node(signature, min_size, max_size, tuple(children))


def _count_overlaps(left: Leaf, right: Leaf) -> np.ndarray:
    _, left_indices, right_indices = np.intersect1d(
        left.words, right.words, assume_unique=True, return_indices=True
    )
    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(left_indices), _WORDS_PER_BATCH):
        batch = slice(start, start + _WORDS_PER_BATCH)
        common_bits = (
            left.bitmaps[:, None, left_indices[batch]]
            & right.bitmaps[None, :, right_indices[batch]]
        )
        overlaps += np.bitwise_count(common_bits).sum(axis=2, dtype=np.int64)
    return overlaps
