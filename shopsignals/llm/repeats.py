"""Exact substring deduplication with a sharded, enhanced suffix array.

A *window* is ``min_length`` consecutive bytes. Its *seed* is its minimizer, the smallest hash of its short
substrings, so equal windows have equal seeds and adjacent windows usually share one.

1. Look up seeds across the corpus. Text whose seeds occur in no other document cannot be a duplicate.
2. Route each remaining window to a shard keyed by the position of its seed's first occurrence. This co-locates
   all occurrences of a string and keeps long repeats contiguous, as *passages*.
3. Build a suffix array over each shard's passages and scan it for maximal repeats.

A seed that is too frequent for one shard is a *hot* seed (``_CROWDED``). To avoid skew, its passages are searched
in slices of their own block, and an aggregation then compares each slice's first occurrences window by window.
``maximal_repeats`` needs every occurrence, so it compares all hot windows and chains them back into spans.
Hashes are only used for routing; matches are always decided by comparing bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    explode,
    lag,
    lead,
    lit,
    nullif,
    sequence,
    substring,
    when,
)

from shopsignals.llm import arrays
from shopsignals.llm.arrays import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    unpack_binary,
    combine_chunks,
)
from shopsignals.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    get_block_id,
    get_index_in_block,
    decode_responses,
)
from shopsignals.llm.suffix_array import SuffixArray, longest_earlier_repeats
from shopsignals.operators.joins import lookup_join
from shopsignals.workspace import materialize

_PASSAGE_SCHEMA = "shard long, row long, doc_id long, start long, text binary"
_SPAN_SCHEMA = "row long, start long, end long"
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
_OCCURRENCE_SCHEMA = "repeat_id string, length long, doc_id long, start long"

# Sentinel shard ids for unrouted seeds and hot seeds. Regular shard ids start at 1.
_NOWHERE, _CROWDED = 0, -1
_SHARDS_PER_BLOCK = 8
_HASH_BATCH_SIZE = 1 << 15
_OCCURRENCES_PER_BATCH = 1 << 18
_SENTINEL_ID = np.iinfo(np.int64).max


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the merged removed spans, as ``start`` and
    exclusive ``end`` offsets in UTF-8 bytes) and ``kept`` (the remaining bytes; a span may split a character).
    Matches are computed on the original input and never cross document boundaries.

    Null text is treated as empty. Repeats within a document, or between rows with the same id, are kept. Null ids
    sort last. Other columns are ignored. ``block_bytes`` controls task size and does not affect the result.
    """
    blocks, passages = _shard_passages(
        docs, min_length, id_column, text_column, block_bytes
    )
    shard_spans = _group_by_shard(passages).applyInArrow(
        lambda shard: _find_duplicate_spans(shard, min_length), _SPAN_SCHEMA
    )
    duplicate_windows = _find_repeated_windows(passages).filter(
        col("doc_id") > col("first_id")
    )
    spans = shard_spans.union(
        duplicate_windows.select("row", "start", col("start") + min_length)
    )
    return blocks.apply_with(
        spans.withColumn("block", get_block_id(col("row"))),
        _remove_spans,
        _CLEANED_SCHEMA,
    )


def maximal_repeats(
    docs: DataFrame,
    min_length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences of maximal repeats of at least ``min_length`` bytes shared by different documents.

    Returns ``repeat_id`` (the MD5 of the repeated bytes, used as the group key), ``length``, ``doc_id`` and
    ``start``. Repeats are only maximal within a shard: one that is too long for a shard, or whose parts first
    occur in different places, is reported as overlapping pieces. A repeat too frequent for one shard is split
    wherever part of it has additional occurrences. Each group lists all occurrences of its bytes in the corpus.
    Nulls and duplicate ids are handled as in ``remove_repeats``.
    """

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_all_occurrences(pa.Table.from_batches(batches), min_length)

    blocks, passages = _shard_passages(
        docs, min_length, id_column, text_column, block_bytes
    )
    shard_occurrences = _group_by_shard(passages.filter(col("shard") > 0)).applyInArrow(
        find_occurrences, _OCCURRENCE_SCHEMA
    )
    spans = _chain_windows(
        _explode_windows(passages.filter(col("shard") < 0), min_length), min_length
    )
    hot_occurrences = blocks.apply_with(
        spans.withColumn("block", get_block_id(col("row"))),
        _spans_to_occurrences,
        _OCCURRENCE_SCHEMA,
    )
    return (
        shard_occurrences.union(hot_occurrences)
        .distinct()
        .withColumn("doc_id", nullif("doc_id", lit(_SENTINEL_ID)))
    )


def _shard_passages(
    docs: DataFrame, min_length: int, id_column: str, text_column: str, size: int
) -> tuple[DocumentBlocks, DataFrame]:
    """Return the document blocks and candidate passages (``_PASSAGE_SCHEMA``). A null shard marks a hot window."""
    if min_length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    blocks = DocumentBlocks.of(docs, id_column, text_column, size)
    router = _ShardRouter(
        min_length, size // _SHARDS_PER_BLOCK + 1, blocks.count * _SHARDS_PER_BLOCK
    )
    responses = blocks.look_up(
        router.ask, {"position": np.uint32, "count": np.uint16}, router.decide
    )
    passages = blocks.apply_with(responses, router.passages, _PASSAGE_SCHEMA)
    return blocks, materialize(passages, "repeated-passages", release_shuffles=True)


def _group_by_shard(passages: DataFrame):
    return passages.filter(col("shard").isNotNull()).groupBy("shard")


def _find_repeated_windows(passages: DataFrame) -> DataFrame:
    windows = passages.filter(col("shard").isNull())
    doc_id_ranges = windows.groupBy("text").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    return lookup_join(
        windows,
        doc_id_ranges.filter(col("first_id") < col("last_id")),
        ["text"],
        "inner",
    )


def _explode_windows(passages: DataFrame, length: int) -> DataFrame:
    """Explode hot ``passages`` into windows, each with the byte ``before`` and ``after`` it (-1 at a boundary)."""
    doc_window_spec = Window.partitionBy("row").orderBy("start")
    start = col("start")
    text = col("text")
    num_windows = F.length(text) - length + 1
    no_byte = lit(-1)
    # A passage that crosses a slice boundary continues in the next row.
    boundary_bytes = {
        "before": when(
            lag(start + num_windows).over(doc_window_spec) == start,
            lag(_byte_at(num_windows - 1)).over(doc_window_spec),
        ),
        "after": when(
            lead(start).over(doc_window_spec) == start + num_windows,
            lead(_byte_at(lit(length - 1))).over(doc_window_spec),
        ),
    }
    offset = col("at")
    return (
        passages.withColumns(boundary_bytes)
        .withColumn("at", explode(sequence(lit(0), num_windows - 1)))
        .select(
            "row",
            "doc_id",
            (start + offset).alias("start"),
            substring(text, offset + 1, length).alias("text"),
            when(offset > 0, _byte_at(offset - 1))
            .otherwise(coalesce("before", no_byte))
            .alias("before"),
            when(offset < num_windows - 1, _byte_at(offset + length))
            .otherwise(coalesce("after", no_byte))
            .alias("after"),
        )
    )


def _byte_at(offset: Column) -> Column:
    return conv(F.hex(substring("text", offset + 1, 1)), 16, 10).cast("int")


def _chain_windows(windows: DataFrame, length: int) -> DataFrame:
    """Merge maximal runs of shared ``windows`` that always occur together into spans (``_SPAN_SCHEMA``)."""

    def is_boundary(side: str) -> Column:
        return (F.min(side) < F.max(side)) | (F.min(side) < 0)

    is_shared = F.min("doc_id") < F.max("doc_id")
    window_flags = windows.groupBy("text").agg(
        is_shared.alias("is_shared"),
        is_boundary("before").alias("opens"),
        is_boundary("after").alias("closes"),
    )
    shared_windows = lookup_join(
        windows, window_flags.filter("is_shared"), ["text"], "inner"
    )
    doc_window_spec = Window.partitionBy("row").orderBy("start")
    start = col("start")
    flagged_windows = shared_windows.withColumn(
        "begins", col("opens") | lag("closes", default=True).over(doc_window_spec)
    )
    runs = flagged_windows.withColumn(
        "first", F.max(when(col("begins"), start)).over(doc_window_spec)
    )
    return (
        runs.groupBy("row", "first")
        .agg(F.max(start) + length)
        .toDF("row", "start", "end")
    )


class _SeedRuns(NamedTuple):
    """Runs of consecutive windows that share a seed, as offsets into a block's concatenated text."""

    start: np.ndarray
    end: np.ndarray
    document: np.ndarray
    seed: np.ndarray


@dataclass(frozen=True)
class _ShardRouter:
    """Assigns windows to shards by seed."""

    window: int
    shard_bytes: int
    shards: int

    def ask(self, block: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        runs = self._stretches(*unpack_binary(block["text"]))
        seeds, first_runs, _, counts = self._tally(runs)
        return seeds, {"position": runs.start[first_runs], "count": counts}

    def decide(
        self,
        starts: np.ndarray,
        block: np.ndarray,
        position: np.ndarray,
        count: np.ndarray,
    ) -> np.ndarray:
        """Return the shard id for each seed, or ``_NOWHERE`` if it occurs in only one block."""
        first_positions = np.minimum.reduceat(block << 32 | position, starts)
        shard_ids = self._shard_of(
            first_positions, np.add.reduceat(count, starts, dtype=np.int64)
        )
        return np.where(
            np.diff(starts, append=len(block)) > 1, shard_ids, _NOWHERE
        ).astype(np.int32)

    def passages(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        block = block.drop_columns("doc_id").append_column(
            "doc_id", block["doc_id"].fill_null(_SENTINEL_ID)
        )
        data, offsets = unpack_binary(block["text"])
        runs = self._stretches(data, offsets)
        _, first_runs, seed_indices, counts = self._tally(runs)
        global_positions = block["row"][0].as_py() | runs.start

        # A seed that is unique to this block may still occur in several of its documents.
        shard_by_seed = decode_responses(responses, np.int32).astype(np.int64)
        local_seeds = seed_indices[
            (runs.document != runs.document[first_runs][seed_indices])
            & (shard_by_seed[seed_indices] == _NOWHERE)
        ]
        shard_by_seed[local_seeds] = self._shard_of(
            global_positions[first_runs[local_seeds]], counts[local_seeds]
        )
        shard_ids = np.where(
            shard_by_seed[seed_indices] == _CROWDED,
            -1 - global_positions // self.shard_bytes,
            shard_by_seed[seed_indices],
        )

        is_passage_start = run_start_mask(shard_ids) | run_start_mask(runs.document)
        is_routed = shard_ids[is_passage_start] != _NOWHERE
        shard_ids = shard_ids[is_passage_start][is_routed]
        starts = runs.start[is_passage_start][is_routed]
        ends = runs.end[np.roll(is_passage_start, -1)][is_routed]
        tables = [self._rows(block, data, offsets, pa.array(shard_ids), starts, ends)]
        for hot_shard_id in np.unique(shard_ids[shard_ids < 0]):
            positions = concat_ranges(
                starts[shard_ids == hot_shard_id],
                (ends - starts)[shard_ids == hot_shard_id],
            )
            window_starts = self._first_windows(
                data, offsets, block["doc_id"].to_numpy(), positions
            )
            tables.append(
                self._rows(
                    block,
                    data,
                    offsets,
                    pa.nulls(len(window_starts), pa.int64()),
                    window_starts,
                    window_starts + 1,
                )
            )
        return pa.concat_tables(tables)

    @property
    def _crowd(self) -> int:
        """The hot-seed threshold: the occurrence count at which a single seed fills a shard."""
        return min(self.shard_bytes // self.window + 1, np.iinfo(np.uint16).max)

    def _shard_of(self, first_positions: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Assign seeds to shards by bucketing their first positions, with narrower buckets for more frequent seeds."""
        shifts = np.maximum(
            (self.shard_bytes // 4).bit_length() - np.frexp(counts)[1] // 2 * 2, 0
        )
        buckets = splitmix64(first_positions >> shifts << 5 | shifts) % np.uint64(
            self.shards
        )
        return np.where(counts >= self._crowd, _CROWDED, buckets.astype(np.int64) + 1)

    def _stretches(self, data: np.ndarray, offsets: np.ndarray) -> _SeedRuns:
        starts = [np.zeros(0, np.int64)]
        seeds = [np.zeros(0, np.uint64)]
        for batch_start in range(0, len(data) - self.window + 1, _HASH_BATCH_SIZE):
            batch_seeds = _compute_window_seeds(
                data[batch_start : batch_start + _HASH_BATCH_SIZE + self.window - 1],
                self.window,
            )
            run_starts = np.flatnonzero(run_start_mask(batch_seeds))
            starts.append(batch_start + run_starts)
            seeds.append(batch_seeds[run_starts])
        starts = np.concatenate(starts)
        seeds = np.concatenate(seeds)

        # Exclude windows that extend past the end of their document.
        limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([starts, offsets, limits]))
        boundaries = boundaries[run_start_mask(boundaries)]
        doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        valid_indices = np.flatnonzero(boundaries[:-1] < limits[doc_indices])
        run_indices = np.searchsorted(starts, boundaries[valid_indices], "right") - 1
        return _SeedRuns(
            boundaries[valid_indices],
            boundaries[valid_indices + 1],
            doc_indices[valid_indices],
            splitmix64(seeds[run_indices]),
        )

    def _tally(self, runs: _SeedRuns) -> tuple[np.ndarray, ...]:
        """Return the distinct seeds, each seed's first run, each run's seed index, and the capped seed counts."""
        seeds, first_runs, seed_indices = np.unique(
            runs.seed, return_index=True, return_inverse=True
        )
        occurrences = (runs.end - runs.start) // self.window + 1
        return (
            seeds,
            first_runs,
            seed_indices,
            np.minimum(np.bincount(seed_indices, occurrences), self._crowd).astype(
                np.int64
            ),
        )

    def _first_windows(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return the positions of the windows in a slice that occur in no earlier document of that slice."""
        window_bytes = np.lib.stride_tricks.sliding_window_view(data, self.window)[
            positions
        ].reshape(-1)
        windows = arrays.pack_binary(
            window_bytes, np.arange(len(positions) + 1) * self.window
        )
        codes = windows.dictionary_encode().indices.to_numpy()
        window_doc_ids = doc_ids[np.searchsorted(offsets, positions, "right") - 1]
        return positions[
            window_doc_ids
            == window_doc_ids[run_start_mask(np.maximum.accumulate(codes))][codes]
        ]

    def _rows(
        self,
        block: pa.Table,
        data: np.ndarray,
        offsets: np.ndarray,
        shard_ids: pa.Array,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.Table:
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        texts = [
            data[start : end + self.window - 1].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.table(
            {
                "shard": shard_ids,
                "row": block["row"].take(doc_indices),
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts - offsets[doc_indices],
                "text": pa.array(texts, pa.binary()),
            }
        )


def _compute_window_seeds(data: np.ndarray, window: int) -> np.ndarray:
    """Compute each window's minimizer over k-mers just under half the window length (at least 8 bytes)."""
    kmer_length = max(window * 9 // 20, 8)
    covered_bytes = 8
    hashes = arrays.octets(data)[:-7] * np.uint64(0x9E3779B97F4A7C15)
    while covered_bytes < kmer_length:
        step = min(covered_bytes, kmer_length - covered_bytes)
        hashes = (hashes[:-step] ^ hashes[:-step] >> np.uint64(29)) * np.uint64(
            0xBF58476D1CE4E5B9
        ) + hashes[step:]
        covered_bytes += step
    while covered_bytes < window:
        step = min(covered_bytes - kmer_length + 1, window - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes += step
    return hashes


def _find_duplicate_spans(shard: pa.Table, min_length: int) -> pa.Table:
    """Return the spans (``_SPAN_SCHEMA``) of a shard's passages that also occur in an earlier document."""
    suffixes = SuffixArray.of(combine_chunks(shard["text"]), min_length)
    doc_ids = shard["doc_id"].to_numpy()[suffixes.passage]
    lengths = longest_earlier_repeats(suffixes.maximal_repeats(doc_ids), doc_ids)
    is_duplicate = lengths > 0
    passage_indices = suffixes.passage[is_duplicate]
    starts = suffixes.offset[is_duplicate]
    passage_indices, starts, ends = _merge_spans(
        passage_indices, starts, starts + lengths[is_duplicate]
    )
    passage_starts = shard["start"].to_numpy()[passage_indices]
    return pa.table(
        {
            "row": shard["row"].take(passage_indices),
            "start": passage_starts + starts,
            "end": passage_starts + ends,
        }
    )


def _find_all_occurrences(shard: pa.Table, min_length: int) -> Iterator[pa.RecordBatch]:
    texts = shard["text"].to_pylist()
    suffixes = SuffixArray.of(combine_chunks(shard["text"]), min_length)
    doc_ids = shard["doc_id"].to_numpy()[suffixes.passage]
    positions = shard["start"].to_numpy()[suffixes.passage] + suffixes.offset
    repeats = np.array(list(suffixes.maximal_repeats(doc_ids)), np.int64).reshape(-1, 4)
    for batch_start, batch_end in arrays.slice_bounds(
        repeats[:, 2] - repeats[:, 1], _OCCURRENCES_PER_BATCH
    ):
        lengths, starts, ends, _ = repeats[batch_start:batch_end].T
        representatives = zip(
            suffixes.passage[starts], suffixes.offset[starts], lengths
        )
        repeat_ids = [
            hashlib.md5(texts[passage][offset : offset + length]).hexdigest()
            for passage, offset, length in representatives
        ]
        suffix_indices = concat_ranges(starts, ends - starts)
        repeat_indices = arrays.offsets_to_parent_indices(
            lengths_to_offsets(ends - starts)
        )
        columns = [
            pa.array(repeat_ids).take(repeat_indices),
            lengths[repeat_indices],
            doc_ids[suffix_indices],
            positions[suffix_indices],
        ]
        yield pa.record_batch(columns, names=["repeat_id", "length", "doc_id", "start"])


def _spans_to_occurrences(block: pa.Table, spans: pa.Table) -> pa.Table:
    """Convert a block's spans from ``_SPAN_SCHEMA`` to ``_OCCURRENCE_SCHEMA``."""
    data, offsets = unpack_binary(block["text"])
    rows, starts, ends = (spans[name].to_numpy() for name in ("row", "start", "end"))
    doc_indices = get_index_in_block(rows)
    byte_ranges = zip(offsets[doc_indices] + starts, offsets[doc_indices] + ends)
    repeat_ids = pa.array(
        (hashlib.md5(data[start:end]).hexdigest() for start, end in byte_ranges),
        pa.string(),
    )
    columns = [repeat_ids, ends - starts, block["doc_id"].take(doc_indices), starts]
    return pa.table(columns, names=["repeat_id", "length", "doc_id", "start"])


def _merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group, and return them sorted by group and start."""
    start_keys = np.sort(group_ids << 32 | starts)
    end_keys = np.sort(group_ids << 32 | ends)
    is_span_start = start_keys > np.append(-1, end_keys)[:-1]
    return (
        start_keys[is_span_start] >> 32,
        start_keys[is_span_start] & 0xFFFFFFFF,
        end_keys[np.roll(is_span_start, -1)] & 0xFFFFFFFF,
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    data, offsets = unpack_binary(block["text"])
    rows, starts, ends = (spans[name].to_numpy() for name in ("row", "start", "end"))
    doc_indices, starts, ends = _merge_spans(get_index_in_block(rows), starts, ends)
    span_offsets = np.searchsorted(doc_indices, np.arange(len(block) + 1))
    boundaries = (
        np.stack([starts, ends], axis=1) + offsets[doc_indices, None]
    ).reshape(-1)
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                span_offsets,
            ),
            "kept": arrays.pack_binary(
                data[keep_mask],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
