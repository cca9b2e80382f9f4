"""Mix data sources according to weights that vary over training, using only DataFrame functions.

Training time runs from 0 to 1. The integral of a source's weight schedule determines its share of the words,
and the integral up to a given time is its cumulative demand at that time. Each source's documents are shuffled
and concatenated, once per epoch. A document is sampled when the cumulative demand reaches its midpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shopsignals.operators.joins import lookup_join
from shopsignals.workspace import materialize

# Maps a source's name and index (zero-based, in code point order, nulls last) to its weights:
# an array of two or more non-negative numbers, evenly spaced in time and linearly interpolated.
Schedule = Callable[[Column, Column], Column]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def schedule_by_source(
    weights: Mapping[str, Sequence[float]], others: Sequence[float] = (0,)
) -> Schedule:
    """Build a schedule that looks up weights by source name, defaulting to ``others``. A single weight is constant."""

    def schedule(source: Column, _: Column) -> Column:
        return coalesce(
            *(
                when(source == name, _weight_curve(curve))
                for name, curve in weights.items()
            ),
            _weight_curve(others),
        )

    return schedule


def round_robin_schedule(*weights: Sequence[float]) -> Schedule:
    """Build a schedule that assigns the given weight curves to sources in round-robin order."""
    return lambda _, source_index: array(*map(_weight_curve, weights))[
        source_index % len(weights)
    ]


@dataclass(frozen=True)
class MixPlan:
    """A data mix whose ``plan`` has one row per distinct document, with the ``positions`` at which it is sampled."""

    docs: DataFrame
    key: Column
    plan: DataFrame

    def account(self) -> DataFrame:
        """Return a sampling report with one row per input row, sorted by ``position`` with nulls last.

        ``position`` is the time at which the row is first sampled, or null if it never is. The other columns are
        ``doc_id``, ``size``, ``source_size`` and ``target`` (the source's total and target word counts), ``taken``
        (the words the row contributes to the mix, including repeats), ``source`` and all ``positions``.
        """
        report_df = self.plan.withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        ).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * size("positions")).alias("taken"),
            col("source.name").alias("source"),
            array_min("positions").alias("position"),
            "positions",
        )
        return report_df.orderBy(asc_nulls_last("position"), "doc_id")

    def training_order(self) -> DataFrame:
        """Return each input row once per time it is sampled, globally sorted so output files are in training order."""
        sampled_keys = self.plan.filter(size("positions") > 0).select(
            "key", "positions"
        )
        sampled_docs = self.docs.select(self.key, struct("*").alias("doc")).join(
            sampled_keys, "key"
        )
        exploded = sampled_docs.select(
            "key", "doc", explode("positions").alias("position")
        )
        return exploded.orderBy("position", "key.doc_id", "key.lot").select("doc.*")


def plan_mix(
    docs: DataFrame,
    schedule: Schedule,
    share: float = 1.0,
    max_epochs: float = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
    buckets: int = 1_024,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, reading each source at most ``max_epochs`` times.

    A source's shortfall is redistributed to the other sources by weight. Each source's sampled word count is within
    half a document of its target. The mix is deterministic for a given input and ``seed``. Each source is hashed
    into ``buckets`` buckets; only the source table, with one row per source, is sorted in a single partition.

    A null text has no words, and a null source is treated as its own source. Sources with weight 0 are never sampled.
    Rows with the same id, source and text are sampled together as one larger document. Ids may be null. Other
    columns are passed through.
    """
    source = col(source_column).cast("string")
    text = col(text_column)
    doc_id = col(id_column).alias("doc_id")
    key = struct(
        xxhash64(lit(seed), doc_id, source, source.isNull(), text).alias("lot"), doc_id
    ).alias("key")
    word_count = (
        coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    # Wrap the source in a struct to make the join key null-safe.
    row_sizes = docs.select(
        key, struct(source.alias("name")).alias("source"), word_count
    )
    doc_sizes = materialize(
        row_sizes.groupBy("key", "source", "size").agg(count("*").alias("copies")),
        "mix-sizes",
    )
    doc_sizes = doc_sizes.withColumns(
        {"words": col("size") * col("copies"), "bucket": pmod("key.lot", lit(buckets))}
    )

    by_bucket = doc_sizes.groupBy("source", "bucket").agg(F.sum("words").alias("words"))
    by_source = by_bucket.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = _add_source_targets(by_source, schedule, share, max_epochs)
    bucket_offsets = by_bucket.select(
        "source",
        "bucket",
        _cumulative_words_before(["source"], "bucket").alias("bucket_start"),
    )
    doc_offsets = doc_sizes.withColumn(
        "start", _cumulative_words_before(["source", "bucket"], "key")
    )
    joined = doc_offsets.join(
        lookup_join(bucket_offsets, sources, ["source"]), ["source", "bucket"]
    )

    midpoint = col("bucket_start") + col("start") + col("words") / 2
    epoch_offsets = array(
        *(
            epoch * col("source_size") + midpoint
            for epoch in range(math.ceil(max_epochs))
        )
    )
    sampled_offsets = F.filter(epoch_offsets, lambda offset: offset < col("target"))
    positions = transform(
        sampled_offsets,
        lambda offset: _time_at_area(offset / col("target") * col("weight")),
    )
    plan = joined.select(
        "key",
        "source",
        "size",
        "copies",
        "source_size",
        "target",
        positions.alias("positions"),
    )
    return MixPlan(docs, key, plan)


def add_training_position(docs: DataFrame, output: str = "position") -> DataFrame:
    """Add or replace the column ``output`` with each row's zero-based position in a saved ``training_order``.

    Spark reads Parquet files in order of size rather than name, so the order is recovered from file path and row index.
    Rows that are not read directly from files get monotonically increasing ids in their current order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return docs.withColumn(output, monotonically_increasing_id())
    indexed = docs.select(
        struct("*").alias("doc"),
        metadata.file_path.alias("path"),
        metadata.row_index.alias("row"),
    )
    file_id = xxhash64("path").alias("file")
    row_count = col("rows")
    file_counts = indexed.groupBy("path").agg((F.max("row") + 1).alias("rows"))
    file_offsets = file_counts.select(
        file_id,
        (F.sum(row_count).over(Window.orderBy("path")) - row_count).alias("start"),
    )
    joined = indexed.select("doc", "row", file_id).join(
        materialize(file_offsets, "file-starts"), "file"
    )
    return joined.select(
        col("doc").withField(output, col("start") + col("row")).alias("doc")
    ).select("doc.*")


def _weight_curve(weights: Sequence[float]) -> Column:
    if not weights or min(weights) < 0:
        raise ValueError(
            "a schedule needs at least one weight, and none may be negative"
        )
    return lit([float(weight) for weight in weights] * (2 if len(weights) == 1 else 1))


def _cumulative_words_before(keys: list[str], order_column: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("words").over(window) - col("words")


def _add_source_targets(
    sources: DataFrame, schedule: Schedule, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``curve``, cumulative ``areas`` under it, total area (``weight``) and ``target`` word count."""
    curve = col("curve")
    weight = col("weight")
    name = col("source.name")
    source_index = row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    n_segments = size(curve) - 1
    areas = aggregate(
        sequence(lit(1), n_segments),
        array(lit(0.0)).cast("array<double>"),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (curve[i - 1] + curve[i]) / 2 / n_segments
        ),
    )
    weighted = sources.withColumn("number", source_index).withColumn(
        "curve", schedule(name, col("number"))
    )
    weighted = weighted.withColumn("areas", areas).withColumn(
        "weight", element_at("areas", -1)
    )

    # Water-filling: sources are exhausted in order of supply per unit weight. Assuming any prefix is exhausted gives
    # a lower bound on the words per unit weight that the rest must supply, so the true level is the largest bound.
    supply = col("source_size") * float(max_epochs)
    exhaustion_order = Window.orderBy(
        try_divide(supply, weight).asc_nulls_last(), "number"
    )
    all_sources = exhaustion_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = share * F.sum("source_size").over(all_sources) - (
        F.sum(supply).over(exhaustion_order) - supply
    )
    remaining_weight = F.sum(weight).over(all_sources) - (
        F.sum(weight).over(exhaustion_order) - weight
    )
    with_levels = weighted.withColumn(
        "level", when(weight > 0, remaining_words / remaining_weight).otherwise(0.0)
    )
    target = least(supply, weight * F.max("level").over(all_sources))
    return with_levels.withColumn("target", target).drop("number", "level")


def _time_at_area(area: Column) -> Column:
    """Return the time at which the area under a source's ``curve`` reaches ``area``, by solving a quadratic."""
    curve, areas = col("curve"), col("areas")
    n_segments = size(curve) - 1
    segment = least(size(F.filter(areas, lambda x: x <= area)), n_segments) - 1
    height = curve[segment]
    slope = curve[segment + 1] - curve[segment]
    remainder = (area - areas[segment]) * n_segments
    fraction = try_divide(
        2 * remainder,
        height + sqrt(greatest(height * height + 2 * slope * remainder, lit(0.0))),
    )
    return (segment + coalesce(fraction, lit(0.0))) / n_segments
