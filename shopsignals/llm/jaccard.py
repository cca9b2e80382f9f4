"""An exact Jaccard similarity self-join on word shingles, using signature trees.

1. Count each shingle's document frequency. A document with too many shingles unique to it cannot have any links.
2. Group documents that differ only in shingles unique to them into equivalence classes, so duplicates are
   compared once.
3. Apply the prefix filter (Chaudhuri, Ganti and Kaushik, 2006): two similar sets must share one of their
   rarest shingles. Those shingles assign each class to one or a few candidate groups.
4. Find the links in each group with signature trees. Large groups are split into slices, with one task per
   pair of slices, which bounds memory without missing any links.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shopsignals.llm import links
from shopsignals.llm.arrays import (
    count_pairs,
    lengths_to_offsets,
    unpack_binary,
    combine_chunks,
)
from shopsignals.llm.blocks import BLOCK_BYTES, DocumentBlocks, decode_responses
from shopsignals.llm.signature_tree import (
    TokenSets,
    meets_jaccard_threshold,
    find_similar_pairs,
)
from shopsignals.llm.words import hash_shingles, split_words
from shopsignals.operators.joins import lookup_join
from shopsignals.workspace import materialize

_SHINGLE_SET_SCHEMA = "row long, id long, size long, class binary, shared binary, minhash long, rarest array<long>"
# Frequencies are only used to order shingles from rarest to most common, so they can safely be capped.
_MAX_SHINGLE_FREQUENCY = np.iinfo(np.uint16).max
# Minimum cost of a set against a slice's capacity, which bounds the number of pairs one task can produce.
_MIN_SET_COST = 400


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    slice_shingles: int = 400_000,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (the number of other rows directly linked to it). Text is split on ASCII
    whitespace, and A-Z are lowercased. Shingles are compared by 64-bit fingerprints.

    A text with fewer than ``width`` words forms one shingle. A null or blank text has no shingles and no links.
    Repeated rows are treated like any other duplicates. A row with a null id has no links and a null component.
    Other columns are ignored. Each task holds about ``block_bytes`` of text or twice ``slice_shingles`` shingles,
    or a single long document; neither setting affects the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    blocks = DocumentBlocks.of(docs, id_column, text_column, block_bytes)
    counts = blocks.look_up(
        partial(_count_block_shingles, width=width),
        {"count": np.uint8},
        _sum_shingle_counts,
    )
    records = blocks.apply_with(
        counts,
        partial(_build_set_records, width=width, threshold=exact_threshold),
        _SHINGLE_SET_SCHEMA,
    )
    shingle_sets = materialize(records, "shingle-sets", release_shuffles=True)

    candidates = shingle_sets.filter(col("class").isNotNull())
    first_member = F.min(struct("id", "row")).alias("first")
    classes = (
        candidates.groupBy("class")
        .agg(first_member, F.count("*").alias("copies"))
        .select("class", "first.*", "copies")
    )
    classes = materialize(classes, "shingle-classes")
    representatives = candidates.join(classes.select("row", "copies"), "row")
    assignments = _assign_tiles(
        _assign_candidate_groups(representatives, 2 * blocks.count, slice_shingles),
        slice_shingles,
    )
    tiles = assignments.join(representatives.drop("class", "rarest"), "row").groupBy(
        "group", "low", "high"
    )
    components = links.merge_summaries(
        tiles.applyInArrow(
            lambda tile: _search_tile(tile, exact_threshold), links.SUMMARY_SCHEMA
        )
    )

    class_results = classes.join(components, "row", "left").select(
        "class",
        coalesce("component_id", "id").alias("component_id"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    linked_df = lookup_join(candidates, class_results, ["class"]).select(
        "id", "size", "component_id", "n_links"
    )
    singletons_df = shingle_sets.filter(col("class").isNull()).select(
        "id", "size", "id", lit(0)
    )
    return linked_df.union(singletons_df).toDF(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Among rows with the same id, the one whose text sorts first is kept. Rows with a null id or blank text are all kept.
    """
    components = jaccard_join(docs, width, threshold, id_column, text_column)
    canonical_ids = components.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    keyed_docs = docs.select(col(id_column).alias("doc_id"), struct("*").alias("doc"))
    first_doc = min_by("doc", struct(col("doc")[text_column])).alias("doc")
    deduped = (
        keyed_docs.join(canonical_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_doc)
        .select("doc.*")
    )
    return deduped.union(docs.filter(col(id_column).isNull()))


def _build_shingle_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingles, each document's set as indices into them, and the set offsets."""
    fingerprints, offsets = hash_shingles(split_words(block["text"]), width)
    shingles, codes = np.unique(fingerprints, return_inverse=True)
    doc_indices, codes, _ = count_pairs(
        np.repeat(np.arange(len(block)), np.diff(offsets)), codes
    )
    return shingles, codes, np.searchsorted(doc_indices, np.arange(len(block) + 1))


def _count_block_shingles(
    block: pa.Table, width: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    shingles, codes, _ = _build_shingle_sets(block, width)
    return shingles, {"count": np.minimum(np.bincount(codes), np.iinfo(np.uint8).max)}


def _sum_shingle_counts(
    starts: np.ndarray, block: np.ndarray, count: np.ndarray
) -> np.ndarray:
    return np.minimum(
        np.add.reduceat(count, starts, dtype=np.int64), _MAX_SHINGLE_FREQUENCY
    ).astype(np.uint16)


def _build_set_records(
    block: pa.Table, answers: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Build one ``_SHINGLE_SET_SCHEMA`` row per document.

    Columns after ``size`` are null unless the document shares enough shingles with the rest of the corpus.
    """
    shingles, codes, offsets = _build_shingle_sets(block, width)
    counts = decode_responses(answers, np.uint16)[codes]
    sizes = np.diff(offsets)
    row_ids = block["row"].to_numpy()
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    slack = np.diff(lengths_to_offsets(counts > 1)[offsets]) - min_overlap

    records = [{}] * len(block)
    for index in np.flatnonzero(
        (sizes > 0) & (slack >= 0) & block["doc_id"].is_valid().to_numpy()
    ):
        doc_slice = slice(offsets[index], offsets[index + 1])
        is_shared = counts[doc_slice] > 1
        shared = shingles[codes[doc_slice][is_shared]].view(np.int64)
        # Members of a class must meet the threshold with each other; otherwise the set gets a singleton class.
        can_share_class = meets_jaccard_threshold(
            len(shared), sizes[index], sizes[index], threshold
        )
        class_key = np.append(
            shared, [sizes[index], -1 if can_share_class else row_ids[index]]
        )
        records[index] = {
            "class": hashlib.sha256(class_key).digest()[:16],
            "shared": shared.tobytes(),
            "minhash": shared[0],
            "rarest": shared[
                np.argsort(counts[doc_slice][is_shared], kind="stable")[
                    : slack[index] + 1
                ]
            ],
        }
    types = {
        "class": pa.binary(),
        "shared": pa.binary(),
        "minhash": pa.int64(),
        "rarest": pa.list_(pa.int64()),
    }
    columns = {
        name: pa.array([record.get(name) for record in records], dtype)
        for name, dtype in types.items()
    }
    return pa.table({"row": row_ids, "id": block["doc_id"], "size": sizes, **columns})


def _assign_candidate_groups(
    representatives: DataFrame, count: int, slice_shingles: int
) -> DataFrame:
    """Return each ``row`` that shares a prefix shingle with another, its slice cost (``room``) and its ``groups``.

    Any mapping from shingles to groups co-locates all similar pairs. This one maps each shingle to the smallest
    row containing it (its ``holder``), then to the smallest holder that co-occurs with that one in any row.
    As a result, the many shingles of a near-duplicate cluster map to the same group.
    """
    cost = least(greatest("size", lit(_MIN_SET_COST)), lit(slice_shingles)).alias(
        "room"
    )
    prefixes = representatives.select("row", cost, explode("rarest").alias("shingle"))
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("row").alias("holder"), F.count("*").alias("rows")
    )
    matched = lookup_join(
        prefixes, shingle_stats.filter(col("rows") > 1), ["shingle"], "inner"
    )
    neighbors = materialize(
        matched.groupBy("row", "room").agg(collect_set("holder").alias("holders")),
        "shingle-holders",
    )
    edges = neighbors.select(
        "row",
        "room",
        array_min("holders").alias("offer"),
        explode("holders").alias("holder"),
    )
    group_lookup = edges.groupBy("holder").agg(
        pmod(xxhash64(F.min("offer")), lit(count)).alias("group")
    )
    row_groups = (
        lookup_join(edges, group_lookup, ["holder"])
        .groupBy("row", "room")
        .agg(collect_set("group").alias("groups"))
    )
    return materialize(row_groups, "shingle-groups")


def _assign_tiles(row_groups: DataFrame, slice_shingles: int) -> DataFrame:
    """Return one row per set and tile, where a tile is a pair of slices (``low``, ``high``) within a ``group``."""
    memberships = row_groups.withColumn("group", explode("groups"))
    slice_counts = memberships.groupBy("group").agg(
        ceil(F.sum("room") / slice_shingles).alias("slices")
    )
    own_slice = pmod(xxhash64("row", "group"), col("slices"))
    other_slice = col("other")
    return (
        lookup_join(memberships, slice_counts, ["group"])
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .select(
            "row",
            "group",
            least(own_slice, other_slice).alias("low"),
            greatest(own_slice, other_slice).alias("high"),
            (own_slice > other_slice).alias("in_high"),
            F.filter("groups", lambda group: group < col("group")).alias(
                "earlier_groups"
            ),
        )
    )


def _search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by(
        [(name, "ascending") for name in ("in_high", "minhash", "size")]
    )
    sets = TokenSets.of(
        *unpack_binary(tile["shared"], np.int64), tile["size"].to_numpy()
    )
    split = len(tile) - np.count_nonzero(tile["in_high"].to_numpy())
    if tile["low"][0] == tile["high"][0]:
        tree = sets.tree(0, len(tile))
        pairs = find_similar_pairs(tree, tree, threshold)
    elif 0 < split < len(tile):
        pairs = find_similar_pairs(
            sets.tree(0, split), sets.tree(split, len(tile)), threshold
        )
    else:
        pairs = []

    # Deduplicate pairs that occur in several groups by counting them only in the lowest-numbered one.
    earlier_groups = combine_chunks(tile["earlier_groups"])
    lengths = earlier_groups.value_lengths().to_numpy()
    bitmaps = (
        TokenSets.of(
            earlier_groups.flatten().to_numpy(), lengths_to_offsets(lengths), lengths
        )
        .leaf(0, len(tile))
        .bitmaps
    )
    unique_pairs = []
    for left, right in pairs:
        is_first_group = ~(bitmaps[left] & bitmaps[right]).any(axis=1)
        unique_pairs.append((left[is_first_group], right[is_first_group]))
    return links.summarize_links(tile, unique_pairs)
