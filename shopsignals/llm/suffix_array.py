"""Enhanced suffix array for finding maximal repeats in a task's passages.

Based on Abouelhoda, Kurtz and Ohlebusch (2004): suffixes with a common prefix form an LCP (longest common
prefix) interval, the intervals nest as a tree, and a single stack-based scan visits them all. An interval
is a maximal repeat if it is left-diverse, i.e. its suffixes are not all preceded by the same byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shopsignals.llm.arrays import (
    run_start_mask,
    octets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    unpack_binary,
)

# Sentinel for the preceding byte: the suffix starts its passage, or an interval's preceding bytes differ.
_LEFT_DIVERSE = -1
_INITIAL_DEPTH = 7

RanksByDepth = list[tuple[int, np.ndarray]]


class Repeat(NamedTuple):
    """A common prefix of ``length`` bytes shared by suffixes ``start:end``, and the first document containing it."""

    length: int
    start: int
    end: int
    first_document: int


class SuffixArray(NamedTuple):
    """Sorted suffixes with their ``passage``, ``offset``, preceding byte and LCP length with the next suffix."""

    passage: np.ndarray
    offset: np.ndarray
    before: np.ndarray
    shared_with_next: np.ndarray

    @classmethod
    def of(cls, passages: pa.Array, min_length: int) -> SuffixArray:
        """Sort all suffixes, then keep the intervals that can contain a maximal repeat of at least ``min_length``.

        Passages are deduplicated before sorting. LCP lengths below ``min_length`` are reported as 0.
        """
        encoded = passages.dictionary_encode()
        data, offsets = unpack_binary(encoded.dictionary)
        passage_counts = np.bincount(encoded.indices)
        passage_codes = offsets_to_parent_indices(offsets)
        suffix_lengths = (offsets[1:][passage_codes] - np.arange(len(data))).astype(
            np.int32
        )
        order, ranks = _sort_suffixes(data, suffix_lengths, min_length)
        prev_bytes = np.roll(data, 1).astype(np.int16)
        prev_bytes[offsets[:-1]] = _LEFT_DIVERSE

        order = order[suffix_lengths[order] >= min_length]
        interval_starts = np.flatnonzero(run_start_mask(dict(ranks)[min_length][order]))
        min_prev_byte = np.minimum.reduceat(prev_bytes[order], interval_starts)
        max_prev_byte = np.maximum.reduceat(prev_bytes[order], interval_starts)
        is_repeated = (
            np.add.reduceat(passage_counts[passage_codes[order]], interval_starts) > 1
        )
        keep_mask = is_repeated & (
            (min_prev_byte != max_prev_byte) | (min_prev_byte == _LEFT_DIVERSE)
        )
        order = order[np.repeat(keep_mask, np.diff(interval_starts, append=len(order)))]

        lcp = np.append(
            _common_prefix_lengths(order[:-1], order[1:], suffix_lengths, ranks), 0
        )[: len(order)]
        suffix_counts = passage_counts[passage_codes[order]]
        suffixes = np.repeat(order, suffix_counts)
        lcp_with_next = suffix_lengths[suffixes]
        lcp_with_next[np.cumsum(suffix_counts) - 1] = np.where(
            lcp >= min_length, lcp, 0
        )
        passage_indices = np.argsort(encoded.indices, kind="stable")[
            concat_ranges(
                lengths_to_offsets(passage_counts)[passage_codes[order]], suffix_counts
            )
        ]
        return cls(
            passage_indices,
            suffixes - offsets[passage_codes[suffixes]],
            prev_bytes[suffixes],
            lcp_with_next,
        )

    def maximal_repeats(self, doc_ids: np.ndarray) -> Iterator[Repeat]:
        """Yield maximal repeats that span multiple documents, inner intervals first. ``doc_ids`` is per suffix."""
        stack = [(0, 0, _LEFT_DIVERSE, 0, 0)]
        suffixes = zip(
            self.shared_with_next.tolist(), self.before.tolist(), doc_ids.tolist()
        )
        for index, (lcp, prev_byte, doc_id) in enumerate(suffixes):
            start, min_doc, max_doc = index, doc_id, doc_id
            while stack[-1][0] >= max(lcp, 1):
                length, start, top_prev_byte, top_min_doc, top_max_doc = stack.pop()
                prev_byte = prev_byte if prev_byte == top_prev_byte else _LEFT_DIVERSE
                min_doc = min(min_doc, top_min_doc)
                max_doc = max(max_doc, top_max_doc)
                if length > lcp and prev_byte == _LEFT_DIVERSE and min_doc < max_doc:
                    yield Repeat(length, start, index + 1, min_doc)
            if lcp:
                stack.append((lcp, start, prev_byte, min_doc, max_doc))


def longest_earlier_repeats(
    repeats: Iterable[Repeat], doc_ids: np.ndarray
) -> np.ndarray:
    """Return, for each suffix, the length of its longest repeat that also occurs in an earlier document, or 0.

    Nested repeats share occurrences, so occurrences are not enumerated per repeat. Instead, the suffixes from a
    repeat's first document stay pending as a group until an enclosing repeat includes an earlier document.
    """
    lengths = [0] * len(doc_ids)
    doc_id_by_suffix = doc_ids.tolist()
    pending_groups: list[list[int]] = []
    next_suffix = 0
    for length, start, end, first_document in repeats:
        pending_groups += ([suffix] for suffix in range(next_suffix, end))
        next_suffix, first_doc_suffixes = end, []
        while pending_groups and pending_groups[-1][0] >= start:
            group = pending_groups.pop()
            if doc_id_by_suffix[group[0]] == first_document:
                first_doc_suffixes, group = (
                    (first_doc_suffixes, group)
                    if len(first_doc_suffixes) > len(group)
                    else (group, first_doc_suffixes)
                )
                first_doc_suffixes += group
            else:
                for suffix in group:
                    lengths[suffix] = length
        pending_groups.append(first_doc_suffixes)
    return np.array(lengths, np.int64)


def _sort_suffixes(
    data: np.ndarray, suffix_lengths: np.ndarray, required_depth: int
) -> tuple[np.ndarray, RanksByDepth]:
    """Sort suffixes of the given lengths by prefix doubling, re-sorting only the tied suffixes in each round.

    Also returns the rank of every suffix at each intermediate depth, including ``required_depth``.
    """
    size = len(data)
    prefix_lengths = np.minimum(suffix_lengths, _INITIAL_DEPTH).astype(np.uint64)
    padding_bits = np.uint64(64) - np.uint64(8) * prefix_lengths
    keys = octets(data, ">") >> padding_bits << padding_bits | prefix_lengths
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size, np.int32)
    depth = _INITIAL_DEPTH
    ranks = [(1, data)] * (_INITIAL_DEPTH - 1)
    while True:
        sort_indices = np.argsort(
            keys, kind=None if depth == _INITIAL_DEPTH else "stable"
        )
        suffixes = order[tied][sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        order[tied] = suffixes
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        ranks.append((depth, rank))
        still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        if len(tied) == 0 and depth >= required_depth:
            return order, ranks
        step = depth if depth >= required_depth else min(depth, required_depth - depth)
        # A suffix that ends within this step sorts before longer ones and gets a unique key, which breaks its tie.
        secondary_keys = np.where(
            suffix_lengths[suffixes] > step,
            rank.take(suffixes + step, mode="clip") + size,
            suffixes,
        )
        keys = rank[suffixes].astype(np.int64) << 32 | secondary_keys
        depth = depth + step


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, suffix_lengths: np.ndarray, ranks: RanksByDepth
) -> np.ndarray:
    max_lcp = np.minimum(suffix_lengths[left], suffix_lengths[right])
    lcp = np.zeros(len(left), np.int64)
    for depth, rank in reversed(ranks):
        is_equal = rank.take(left + lcp, mode="clip") == rank.take(
            right + lcp, mode="clip"
        )
        lcp += depth * (is_equal & (lcp + depth <= max_lcp))
    return lcp
