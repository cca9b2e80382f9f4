r"""Pre-tokenize a batch of texts into the words within which a byte-level tokenizer applies merges.

The word boundaries match the pattern below, but are computed from the character classes of adjacent bytes
to avoid creating a Python object per word.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Letters and numbers are classified by the Unicode version of the installed ``regex`` package, which only
affects recently added characters.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from shopsignals.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

# Contraction suffixes, each of which forms a separate word together with the preceding apostrophe.
_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"

_CHAR_CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
_WHITESPACE_CLASS = 1
_MIN_UTF8_LEAD_BYTE = 0xC0


def pretokenize(
    texts: pa.Array, special_tokens: Collection[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts into words, returning the words in order as bytes and each text's offset into them.

    ``special_tokens`` are matched before splitting, longest first, and each is kept as a single word.
    """
    data, offsets = unpack_binary(texts)
    starts, ends = _find_occurrences(data, offsets, special_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[offsets] = hard_boundaries[starts] = hard_boundaries[ends] = True

    classes = _classify_bytes(data)
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]
    _split_trailing_whitespace(boundaries, hard_boundaries, data, classes)
    _merge_contractions(boundaries, hard_boundaries, data)
    boundaries[concat_ranges(starts + 1, ends - starts - 1)] = False

    word_offsets = np.flatnonzero(boundaries)
    return pack_binary(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _find_occurrences(
    data: np.ndarray, offsets: np.ndarray, strings: Collection[str]
) -> np.ndarray:
    """Return the start and end byte offsets of the occurrences of ``strings`` within the texts."""
    pattern = re.compile(
        b"|".join(
            re.escape(string.encode())
            for string in sorted(strings, key=len, reverse=True)
        )
    )
    text_spans = pairwise(offsets.tolist()) if strings else ()
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_characters(characters: list[str]) -> np.ndarray:
    return np.array(
        [
            match.lastindex
            for match in regex.finditer(_CHAR_CLASS_PATTERN, "".join(characters))
        ],
        np.uint8,
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the index of the ``_CHAR_CLASS_PATTERN`` group that matches its character."""
    classes = np.frombuffer(
        bytearray(data).translate(_classify_characters(list(map(chr, range(256))))),
        np.uint8,
    )
    is_multibyte = data >= 0x80
    multibyte_data = data[is_multibyte]
    char_lengths = np.diff(
        np.flatnonzero(multibyte_data >= _MIN_UTF8_LEAD_BYTE),
        append=len(multibyte_data),
    )
    characters = pack_binary(
        multibyte_data, lengths_to_offsets(char_lengths)
    ).dictionary_encode()
    dictionary_classes = _classify_characters(
        characters.dictionary.cast(pa.string()).to_pylist()
    )
    classes[is_multibyte] = np.repeat(
        dictionary_classes[characters.indices.to_numpy()], char_lengths
    )
    return classes


def _split_trailing_whitespace(
    boundaries: np.ndarray,
    hard_boundaries: np.ndarray,
    data: np.ndarray,
    classes: np.ndarray,
) -> None:
    """Split the last character off each whitespace run before a word, attaching it to that word if it is a space."""
    positions = np.flatnonzero(
        (classes == _WHITESPACE_CLASS) & boundaries[1:] & ~hard_boundaries[1:]
    )
    boundaries[positions + 1] = data[positions] != ord(" ")
    while len(positions):
        is_continuation = data[positions] >> 6 == 0b10
        boundaries[positions[~is_continuation]] = True
        positions = positions[is_continuation] - 1


def _merge_contractions(
    boundaries: np.ndarray, hard_boundaries: np.ndarray, data: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True
