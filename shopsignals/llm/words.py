"""Vectorized word tokenization and 64-bit fingerprints of words and shingles for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shopsignals.llm.arrays import (
    octets,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    unpack_binary,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SHINGLE_HASH_BASE = np.uint64(0x9E3779B97F4A7C13)


class Words(NamedTuple):
    """A batch of tokenized texts. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    octets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes regardless of length."""
        chunk_counts = (self.lengths + 7) // 8
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        remaining_bytes = np.repeat(self.lengths, chunk_counts) - chunk_offsets
        chunks = (
            self.octets[np.repeat(self.starts, chunk_counts) + chunk_offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return np.add.reduceat(
            splitmix64(chunks + splitmix64(remaining_bytes)),
            lengths_to_offsets(chunk_counts)[:-1],
        )

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``length`` bytes, and hashes of their ``length``-byte prefixes.

        ``length`` must be at most 8.
        """
        word_indices = np.flatnonzero(self.lengths >= length)
        return word_indices, splitmix64(
            self.octets[self.starts[word_indices]] & _PREFIX_BYTE_MASKS[length]
        )


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
) -> Words:
    """Split texts into words on ``separators``, which must include the space, and lowercase ASCII letters."""
    data, offsets = unpack_binary(texts)
    delimited = np.insert(data, offsets, ord(" ")).tobytes().lower()
    is_word_byte = np.frombuffer(
        delimited.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return Words(
        octets(np.frombuffer(delimited, np.uint8)), starts, ends - starts, word_offsets
    )


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, and each text's offset into them.

    A text with fewer than ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.fingerprints()
    hashes = padded
    for shift in range(1, width):
        hashes = hashes[:-1] * _SHINGLE_HASH_BASE + padded[shift:]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return splitmix64(
        hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
