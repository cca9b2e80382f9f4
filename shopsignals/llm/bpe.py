"""Byte-level BPE encoding and decoding with a pair occurrence index.

Merges are vectorized across words. Each task concatenates the distinct words of its texts and maps every
mergeable pair to all its positions. It then processes the indexed ranks in ascending order, applies each
merge at all its positions at once, and reindexes only the adjacent pairs.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shopsignals.llm import arrays
from shopsignals.llm.arrays import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    text_udf,
    unpack_binary,
    sanitize_utf8,
)
from shopsignals.llm.pretokens import pretokenize

# Bytes of a partition's text covered by one index. Larger values mean fewer words are encoded repeatedly.
_INDEX_BYTES = 6 << 20
_SYMBOLS_PER_BATCH = 1 << 17
_SENTINEL = -1


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. ``tokens`` maps ids to bytes; ``merges`` holds (left, right, merged) ids in rank order."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a byte-level BPE model from a ``tokenizers`` JSON file. Other model types raise ``ValueError``.

        The file is read on the driver, so executors do not need access to it.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        tokens = [b""] * (max((vocabulary | added_tokens).values()) + 1)
        for token, token_id in (vocabulary | added_tokens).items():
            tokens[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        byte_ids = np.array([vocabulary[character] for character in alphabet], np.int32)
        return cls(
            pa.array(tokens, pa.large_binary()),
            byte_ids,
            np.array(merges, np.int32).reshape(-1, 3),
            added_tokens,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = pretokenize(texts, self.added)
        words = words.dictionary_encode()
        encoded_words = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            encoded_words.values, encoded_words.offsets.to_numpy()[text_offsets]
        )

    def decode(self, ids: pa.Array) -> Iterator[pa.Array]:
        """Decode each list of token ids to bytes, yielding results in size-bounded batches."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        for start, end in arrays.slice_bounds(lengths, _SYMBOLS_PER_BATCH):
            flat_ids = ids[start:end].flatten().fill_null(_SENTINEL).to_numpy()
            valid_ids = pa.array(
                flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
            )
            data, offsets = unpack_binary(self.tokens.take(valid_ids))
            yield arrays.pack_binary(
                data, offsets[lengths_to_offsets(lengths[start:end])]
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(words)
        symbols = self.byte_ids[data]
        added_token_indices = pc.index_in(
            pa.array(list(self.added), pa.binary()), words
        ).to_pylist()
        for word_index, token_id in zip(added_token_indices, self.added.values()):
            if word_index is not None:
                start, end = offsets[word_index : word_index + 2]
                symbols[start], symbols[start + 1 : end] = token_id, _SENTINEL

        symbols = _PairIndex(self.merges, symbols, offsets).merge_all()
        token_positions = np.flatnonzero(symbols != _SENTINEL)
        return to_list_array(
            symbols[token_positions], np.searchsorted(token_positions, offsets)
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Add or replace the ``output`` column with the token ids of the full text.

    No special tokens are inserted, but any that appear literally in the text map to their own ids. Null or empty
    text yields an empty list, and invalid UTF-8 bytes are treated as U+FFFD. Each row is encoded independently.
    """
    return docs.withColumn(
        output, text_udf(tokenizer.encode, "array<int>", _INDEX_BYTES)(col(text_column))
    )


def decode(
    docs: DataFrame, tokenizer: Tokenizer, ids_column: str = "ids", output: str = "text"
) -> DataFrame:
    """Add or replace the ``output`` column with the decoded text, including special tokens.

    Null and unknown ids are skipped, a null list decodes to the empty string, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from tokenizer.decode(ids)

    return docs.withColumn(
        output, sanitize_utf8(arrow_udf(decode_batches, "binary")(ids_column))
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` as ``encode`` and ``decode`` do, using one Python worker per task instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pa.concat_arrays(list(tokenizer.decode(ids)))], ["ids", "spelled"]
        )

    result = text_udf(
        encode_and_decode, "struct<ids: array<int>, spelled: binary>", _INDEX_BYTES
    )(col(text_column))
    return docs.withColumns(
        {"ids": result.ids, "decoded": sanitize_utf8(result.spelled)}
    )


class _PairIndex:
    """Stores words as doubly linked lists of symbols and maps each merge rank to its pair's start positions."""

    def __init__(
        self, merges: np.ndarray, symbols: np.ndarray, word_offsets: np.ndarray
    ) -> None:
        pair_keys = _encode_pair_keys(merges[:, 0], merges[:, 1])
        self.merges = merges
        self.pair_ranks = np.append(np.argsort(pair_keys), _SENTINEL)
        self.pairs = np.append(np.sort(pair_keys), np.iinfo(np.int64).max)

        # A shared sentinel node, which holds no symbol, precedes and follows every word.
        sentinel_index = len(symbols)
        self.symbols = np.append(symbols, np.int32(_SENTINEL))
        self.after = np.arange(1, sentinel_index + 2, dtype=np.int32)
        self.before = np.arange(-1, sentinel_index, dtype=np.int32)
        self.after[word_offsets - 1] = self.before[word_offsets] = sentinel_index
        self.rank_at = np.full(sentinel_index + 1, _SENTINEL, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, sentinel_index, _SYMBOLS_PER_BATCH):
            self._add(np.arange(start, min(start + _SYMBOLS_PER_BATCH, sentinel_index)))

    def merge_all(self) -> np.ndarray:
        """Apply merges until none remain and return the symbols, with ``_SENTINEL`` at removed positions."""
        while self.active:
            rank = heapq.heappop(self.active)
            candidates = np.concatenate(self.positions.pop(rank))
            valid_positions = candidates[self.rank_at[candidates] == rank]
            if len(valid_positions):
                self._merge(valid_positions, *self.merges[rank])
        return self.symbols[:-1]

    def _merge(
        self, positions: np.ndarray, left_id: int, right_id: int, merged_id: int
    ) -> None:
        if left_id == right_id:
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            positions, indices = np.sort(positions), np.arange(len(positions))
            run_starts = np.maximum.accumulate(
                indices * (self.before[positions] != np.roll(positions, 1))
            )
            positions = positions[(indices - run_starts) % 2 == 0]
        right_positions = self.after[positions]
        (
            self.symbols[positions],
            self.symbols[right_positions],
            self.rank_at[right_positions],
        ) = (merged_id, _SENTINEL, _SENTINEL)
        self.after[positions] = self.after[right_positions]
        self.before[self.after[positions]] = positions
        self._add(np.concatenate([self.before[positions], positions]))

    def _add(self, positions: np.ndarray) -> None:
        """Index the pairs that now start at ``positions``. Stale entries are left in place and skipped later."""
        pair_keys = _encode_pair_keys(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        pair_indices = self.pairs.searchsorted(pair_keys)
        self.rank_at[positions] = ranks = np.where(
            self.pairs[pair_indices] == pair_keys,
            self.pair_ranks[pair_indices],
            _SENTINEL,
        )
        entries = np.sort((ranks << 32 | positions)[ranks != _SENTINEL])
        entries = entries[run_start_mask(entries)]
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(run_start_mask(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(positions)])
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[start:end])


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if printable and not a space, else a code point from U+0100 up."""
    fallback_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE models are supported")
