"""Near-duplicate embeddings by product quantisation.

Every distinct vector is indexed in one inverted list and probes its nearest few. Table lookups rule out
the codes that are too far away even allowing for their quantisation error, so they lose no link; the
rest get an exact cosine. Only a pair in which neither vector probes the other's list is missed.

A large family of near copies is cut into many lists, and the nearest few hold only part of it. Their centres
lie among the members, so each vector also probes every list whose centre is within the distance of a link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from shopsignals.llm import links
from shopsignals.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
    combine_chunks,
)
from shopsignals.llm.quantizer import SUBSPACE_WIDTH, ProductQuantizer
from shopsignals.llm.training import bounded_sample
from shopsignals.llm.vectors import (
    TileGrid,
    select_id_and_vector,
    is_valid_vector,
    to_padded_matrix,
)
from shopsignals.operators.joins import lookup_join
from shopsignals.workspace import materialize

_INDEX_ENTRY_SCHEMA = (
    "struct<probes: array<int>, close_lists: array<int>, code: binary, error: float>"
)
_VALUES_PER_BATCH = 1 << 20
_SAMPLES_PER_CENTROID = 16
# Allows for the rounding of single-precision table lookups.
_TOLERANCE = 1e-4


def link_embeddings(
    rows: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.99,
    sample_rows: int = 32_768,
    slice_rows: int = 1_500,
    list_rows: int = 1_500,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``threshold`` or more.

    Returns a row per input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (whether that is its own). No link is
    false. Enough lists are probed to find about the share ``recall`` of pairs right at the threshold, and more
    of closer ones; ``measure_recall`` checks that. Members of a family of near copies probe all the lists around
    them, so its cost grows with its square. The index is fitted on at most ``sample_rows`` vectors. It
    gets enough lists to keep their mean length within ``list_rows``, up to the square of a sixteenth of the sample
    (four million by default). A task compares about ``slice_rows`` codes with as many queries, however full a list is.

    Rows with a null id, and vectors that are null, zero or hold a null or non-finite component, link with
    nothing. Shorter vectors are filled up with zeros. A repeated row is a copy like any other. Other
    columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("the threshold and the recall must be above 0 and at most 1")
    vectors = select_id_and_vector(rows, id_column, vector_column)
    usable = vectors.filter(_is_valid_nonzero_vector())
    distinct = usable.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    classes = materialize(
        distinct.withColumn("row", monotonically_increasing_id()), "distinct-vectors"
    )
    alone = vectors.filter(~_is_valid_nonzero_vector()).select(
        "id", lit(0).cast("long"), "id"
    )

    count, width = classes.agg(F.count("*"), F.max(size("vector"))).first()
    if count:
        sample = bounded_sample(
            classes.select("vector"), sample_rows, "vector", lit(seed)
        ).toArrow()
        index = _IvfPqIndex.fit(
            sample["vector"],
            count,
            width,
            list_rows,
            threshold,
            recall,
            np.random.default_rng(seed),
        )
        entry = arrow_udf(index.entries, _INDEX_ENTRY_SCHEMA)("vector").alias("entry")
        entries = materialize(
            classes.select("*", entry).select(*classes.columns, "entry.*"),
            "vector-index",
        )
        tiles = _assign_tiles(entries, slice_rows).groupBy(
            "list", "code_slice", "query_slice"
        )
        found = links.merge_summaries(
            tiles.applyInArrow(lambda tile: index.search(tile), links.SUMMARY_SCHEMA)
        )
        named = classes.select(_vector_fingerprint(), "id", "copies", "row")
        verdicts = named.join(found, "row", "left").select(
            "fingerprint",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )
        members = lookup_join(
            usable.select(_vector_fingerprint(), "id"), verdicts, ["fingerprint"]
        )
        alone = alone.union(members.drop("fingerprint"))
    linked = alone.toDF("vec_id", "n_links", "component_id")
    return linked.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def measure_recall(
    rows: DataFrame,
    linked: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    every: int = 100,
    block_rows: int = 2_048,
) -> float:
    """The share of true links that ``link_embeddings`` found, or 1 if there are none.

    It is measured by brute force, for the rows whose id is divisible by ``every`` against all rows.
    """
    usable = select_id_and_vector(rows, id_column, vector_column).filter(
        _is_valid_nonzero_vector()
    )
    is_query = col("id") % every == 0
    queries, count, width = usable.agg(
        count_if(is_query), F.count("*"), F.max(size("vector"))
    ).first()

    def count_similar(left: pa.Table, right: pa.Table) -> pa.Table:
        cosines = (
            _to_unit_vectors(left["vector"], width)
            @ _to_unit_vectors(right["vector"], width).T
        )
        return pa.table({"similar": [np.count_nonzero(cosines >= threshold)]})

    tiles = TileGrid.of(queries, count, block_rows).apply(
        usable.filter(is_query), usable, count_similar, "similar long"
    )
    true_links = (tiles.agg(F.sum("similar")).first()[0] or 0) - queries
    found = linked.filter(col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0]
    return found / true_links if true_links > 0 else 1.0


def _is_valid_nonzero_vector() -> Column:
    return is_valid_vector() & exists("vector", lambda component: component != 0)


def _vector_fingerprint() -> Column:
    """128 bits by which copies of a vector find its verdict, so that the vectors need not travel again."""
    return array(*(xxhash64(lit(half), "vector") for half in range(2))).alias(
        "fingerprint"
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    rows = to_padded_matrix(vectors, width)
    # An exact scaling by a power of two keeps the squares of huge and tiny components in range.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _assign_tiles(entries: DataFrame, slice_rows: int) -> DataFrame:
    """A row for each tile that a vector takes part in: as a code in its own list, and as a query where it probes."""
    visited = concat(F.slice("probes", 1, 1), "probes", "close_lists")
    visits = entries.select("*", posexplode(visited).alias("visit", "list")).drop(
        "close_lists"
    )
    visits = visits.withColumn("is_query", col("visit") > 0).drop("visit")
    is_query = col("is_query")
    # Most visits are queries, and of its entry a query needs only its own list.
    probes = when(is_query, F.slice("probes", 1, 1)).otherwise(col("probes"))
    visits = visits.withColumns(
        {"probes": probes, "code": when(~is_query, col("code"))}
    )
    sliced = visits.groupBy("list").agg(
        ceil(count_if(~is_query) / slice_rows).alias("code_slices"),
        ceil(count_if(is_query) / slice_rows).alias("query_slices"),
    )
    # Once stored, the lists have a known size; if they are few, no vector is shuffled to meet them.
    sliced = materialize(sliced.filter(col("code_slices") > 0), "list-slices")

    def slices(count: str, only_own: Column) -> Column:
        own = array(pmod(xxhash64("row"), col(count)))
        return explode(when(only_own, own).otherwise(sequence(lit(0), col(count) - 1)))

    return (
        visits.join(sliced, "list")
        .withColumn("code_slice", slices("code_slices", ~is_query))
        .withColumn("query_slice", slices("query_slices", is_query))
        .drop("code_slices", "query_slices")
    )


@dataclass(frozen=True)
class _IvfPqIndex:
    quantizer: ProductQuantizer
    width: int
    probes: int
    threshold: float

    @classmethod
    def fit(
        cls,
        sample: pa.ChunkedArray,
        count: int,
        width: int,
        list_rows: int,
        threshold: float,
        recall: float,
        random: np.random.Generator,
    ) -> _IvfPqIndex:
        width += -width % SUBSPACE_WIDTH
        units = _to_unit_vectors(sample, width).astype(np.float32)
        most_centres = max(len(units) // _SAMPLES_PER_CENTROID, 1)
        cells = min(math.isqrt(count), most_centres)
        quantizer = ProductQuantizer.fit(
            units,
            cells,
            random,
            min(math.ceil(count / cells / list_rows), most_centres),
        )
        return cls(
            quantizer,
            width,
            quantizer.probes_for(units, threshold, recall, random),
            threshold,
        )

    @property
    def link_distance(self) -> float:
        return math.sqrt(2 - 2 * self.threshold)

    def entries(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        step = _VALUES_PER_BATCH // self.width + 1
        for vectors in batches:
            for start in range(0, len(vectors), step):
                units = _to_unit_vectors(
                    vectors[start : start + step], self.width
                ).astype(np.float32)
                probes = self.quantizer.nearest_lists(units, self.probes)
                codes, errors = self.quantizer.encode(units, probes[:, 0])
                rows = np.arange(len(units) + 1)
                visited = to_list_array(
                    probes.reshape(-1), rows * self.probes
                ), self._close_lists(units, probes)
                fields = *visited, pack_binary(codes, rows * codes.shape[1]), errors
                yield pa.StructArray.from_arrays(
                    fields, ["probes", "close_lists", "code", "error"]
                )

    def _close_lists(self, units: np.ndarray, probes: np.ndarray) -> pa.Array:
        """For each vector, the lists within the link distance that are not among its ``probes``."""
        rows, close = self.quantizer.lists_within(units, self.link_distance)
        further = ~np.isin(
            rows << 32 | close,
            np.arange(len(units))[:, None] << 32 | probes,
            assume_unique=True,
        )
        return to_list_array(
            close[further],
            lengths_to_offsets(np.bincount(rows[further], minlength=len(units))),
        )

    def _visits(
        self, units: np.ndarray, probes: np.ndarray, homes: np.ndarray
    ) -> np.ndarray:
        """Whether each vector (rows) is a query in each of the lists ``homes`` (columns)."""
        distinct, columns = np.unique(homes, return_inverse=True)
        visits = self.quantizer.are_within(units, distinct, self.link_distance)
        rows, ranks = np.nonzero(np.isin(probes, distinct))
        visits[rows, np.searchsorted(distinct, probes[rows, ranks])] = True
        return visits[:, columns]

    def search(self, tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        rows = tile["row"].to_numpy()
        indexed = np.flatnonzero(~is_query)
        queries = np.flatnonzero(is_query)
        units = _to_unit_vectors(tile["vector"], self.width)
        codes = unpack_binary(tile["code"])[0].reshape(-1, self.width // SUBSPACE_WIDTH)
        probes = (
            combine_chunks(tile["probes"])
            .take(indexed)
            .flatten()
            .to_numpy()
            .reshape(-1, self.probes)
        )
        homes = combine_chunks(tile["probes"]).take(queries).flatten().to_numpy()

        distances = self.quantizer.squared_distances(
            tile["list"][0].as_py(), codes, units[queries].astype(np.float32)
        )
        reach = self.link_distance + tile["error"].to_numpy()[indexed]
        # Two vectors that probe each other's lists meet twice, and count once.
        meet_twice = self._visits(units[indexed].astype(np.float32), probes, homes)
        counted = (rows[indexed, None] < rows[queries]) | ~meet_twice
        near_codes, near_queries = np.nonzero(
            counted & (distances <= np.square(reach)[:, None] + _TOLERANCE)
        )

        pairs = []
        step = _VALUES_PER_BATCH // self.width + 1
        for start in range(0, len(near_codes), step):
            one = indexed[near_codes[start : start + step]]
            other = queries[near_queries[start : start + step]]
            similar = np.einsum("ij,ij->i", units[one], units[other]) >= self.threshold
            pairs.append((one[similar], other[similar]))
        return links.summarize_links(tile, pairs)
