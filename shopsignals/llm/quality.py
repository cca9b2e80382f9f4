"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text from its surface features. The scores are then pooled: each host's rate of good
documents is shrunk toward the corpus rate, and each path's toward its host's, by an amount estimated from the
between-group variance. The path rate is the prior that is combined with a document's own score. It therefore
matters most for ambiguous texts, and sites with few documents have little influence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
)

from shopsignals.llm.arrays import (
    run_start_mask,
    to_list_array,
    offsets_to_parent_indices,
    text_udf,
    unpack_binary,
    combine_chunks,
)
from shopsignals.llm.training import sample_labelled_documents, log_loss, minimize
from shopsignals.llm.words import WHITESPACE, split_words
from shopsignals.operators.joins import lookup_join
from shopsignals.workspace import materialize

SIGNALS = (
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "short_words",
    "echoed_words",
    "repeated_phrases",
    "word_length",
    "words",
)

_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _EXCLAMATION, _SYMBOL = range(6)
_L2_PENALTY = 0.02
# Min and max prior strength, as document pseudo-counts. The max applies when groups differ only by chance.
_PRIOR_STRENGTH_BOUNDS = 2.0, 1e6
_RATE_EPSILON = 1e-4
# Summation order across tasks is nondeterministic; rounding removes the floating-point noise from the scores.
_ROUNDING_DIGITS = 9


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over standardized ``SIGNALS``, with a hinge term for each signal at its mean."""

    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    training_logit: float

    def logits(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _build_design_matrix(_extract_signals(texts), self.centres, self.spreads)
            @ self.weights
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit the text classifier on at most ``max_examples`` documents labelled 1 (good) or 0.

    Null and conflicting labels are ignored. If no usable labels remain, every score is 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _extract_signals(texts).reshape(-1),
            np.arange(len(texts) + 1) * len(SIGNALS),
        )

    examples = sample_labelled_documents(
        docs, labels, label_column, id_column, text_column, max_examples
    )
    features_df = examples.select(
        "id",
        "label",
        text_udf(featurize, "array<double>")(col("text")).alias("signals"),
    )
    rows = features_df.toArrow().sort_by("id")
    return _fit_model(
        combine_chunks(rows["signals"]).flatten().to_numpy().reshape(-1, len(SIGNALS)),
        rows["label"].to_numpy(),
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (without ``www.``) and first directory, as ``host`` and ``path`` for ``score_quality``."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"
    return regexp_extract(lower(url), pattern, 1), regexp_extract(
        lower(url), pattern, 2
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``host_rate``, ``path_rate`` and the combined ``score`` for each input row.

    Scores and rates are probabilities that the document is good. The rates are leave-one-out, so a document is
    excluded from its own host and path totals. A null host or path is treated as an empty string, which forms
    a regular group. Null text is treated as empty, duplicate rows are all counted, and other columns are ignored.
    """
    site_columns = (
        coalesce(column.cast("string"), lit("")).alias(name)
        for name, column in dict(host=host, path=path).items()
    )
    logit = text_udf(model.logits, "double")(col(text_column)).alias("logit")
    scored_df = materialize(
        docs.select(col(id_column).alias("doc_id"), *site_columns, logit),
        "text-quality",
    )
    scored_df = scored_df.withColumn("text_score", _sigmoid(col("logit")))
    text_score = col("text_score")

    aggregates = (
        count("*").alias("size"),
        F.sum(text_score).alias("good"),
        F.sum(text_score * text_score).alias("squares"),
    )
    path_stats = materialize(
        scored_df.groupBy("host", "path").agg(*aggregates), "path-quality"
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("size").alias("host_size"), F.sum("good").alias("host_good")
    )
    corpus_rate, host_strength, path_strength = _estimate_priors(path_stats)

    host_rate = (col("host_good") - text_score + host_strength * corpus_rate) / (
        col("host_size") - 1 + host_strength
    )
    path_rate = (col("good") - text_score + path_strength * host_rate) / (
        col("size") - 1 + path_strength
    )
    prior = greatest(least(path_rate, lit(1 - _RATE_EPSILON)), lit(_RATE_EPSILON))
    score = _sigmoid(col("logit") - model.training_logit + log(prior / (1 - prior)))
    output_columns = dict(
        text_score=text_score, host_rate=host_rate, path_rate=path_rate, score=score
    )
    joined_df = lookup_join(
        scored_df, lookup_join(path_stats, host_stats, ["host"]), ["host", "path"]
    )
    return joined_df.select(
        "doc_id",
        *(
            F.round(value, _ROUNDING_DIGITS).alias(name)
            for name, value in output_columns.items()
        ),
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that score below ``threshold``.

    Rows that share an id are all dropped if any of them scores below it. Rows with a null id are always kept.
    """
    scores = score_quality(docs, model, host, path, id_column, text_column)
    rejected_ids = scores.filter(col("score") < threshold).select("doc_id")
    return docs.join(
        rejected_ids, docs[id_column] == rejected_ids["doc_id"], "left_anti"
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _estimate_priors(path_stats: DataFrame) -> tuple[float, float, float]:
    """Return the corpus rate of good documents and the host and path prior strengths, as pseudo-counts.

    A nested ANOVA decomposes the variance of the text scores into document, path and host components.
    """
    size = col("size").cast("double")
    score_sum = col("good")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(size).alias("size"),
        F.sum(score_sum).alias("good"),
        F.sum("squares").alias("squares"),
        count("*").alias("paths"),
        F.sum(score_sum * score_sum / size).alias("by_path"),
        F.sum(size * size).alias("path_pairs"),
    )
    totals = host_stats.agg(
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        count("*").alias("hosts"),
        F.sum(score_sum * score_sum / size).alias("by_host"),
        F.sum(size * size).alias("host_pairs"),
        F.sum(col("path_pairs") / size).alias("mates"),
    ).first()
    if not totals.hosts:
        return 0.5, _PRIOR_STRENGTH_BOUNDS[1], _PRIOR_STRENGTH_BOUNDS[1]

    def estimate_variance(sum_of_squares: float, weight: float) -> float:
        return max(sum_of_squares, 0.0) / weight if weight > 0.5 else 0.0

    def estimate_strength(between_var: float, within_var: float) -> float:
        return (
            min(
                max(within_var / between_var, _PRIOR_STRENGTH_BOUNDS[0]),
                _PRIOR_STRENGTH_BOUNDS[1],
            )
            if between_var
            else _PRIOR_STRENGTH_BOUNDS[1]
        )

    doc_var = estimate_variance(
        totals.squares - totals.by_path, totals.size - totals.paths
    )
    expected_noise = (totals.paths - totals.hosts) * doc_var
    path_var = estimate_variance(
        totals.by_path - totals.by_host - expected_noise, totals.size - totals.mates
    )
    expected_noise = (totals.hosts - 1) * doc_var + (
        totals.mates - totals.path_pairs / totals.size
    ) * path_var
    host_var = estimate_variance(
        totals.by_host - totals.good**2 / totals.size - expected_noise,
        totals.size - totals.host_pairs / totals.size,
    )
    return (
        totals.good / totals.size,
        estimate_strength(host_var, doc_var + path_var),
        estimate_strength(path_var, doc_var),
    )


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if byte >= 128 or character.islower() or character in WHITESPACE:
        return _LETTER
    if character.isalnum():
        return _DIGIT if character.isdigit() else _CAPITAL
    return (
        _PUNCTUATION
        if character in b".,;:?'\"()-"
        else _EXCLAMATION if character == b"!" else _SYMBOL
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _extract_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per text. Ratios are smoothed because they are noisy for short texts."""
    data, offsets = unpack_binary(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    non_letter_positions = np.flatnonzero(classes)
    bin_indices = (
        offsets_to_parent_indices(np.searchsorted(non_letter_positions, offsets))
        * _SYMBOL
        + classes[non_letter_positions]
        - 1
    )
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * _SYMBOL).reshape(
        -1, _SYMBOL
    )

    words = split_words(texts)
    doc_indices = offsets_to_parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    fingerprints = words.fingerprints() + doc_indices.astype(np.uint64)
    trigram_hashes = (
        fingerprints[:-2] * np.uint64(5)
        + fingerprints[1:-1] * np.uint64(3)
        + fingerprints[2:]
    ) >> np.uint64(28)
    trigram_keys = np.sort(
        (doc_indices[2:] << 36 | trigram_hashes.astype(np.int64))[
            doc_indices[2:] == doc_indices[:-2]
        ]
    )
    match_doc_indices = (
        doc_indices[words.lengths <= 3],
        doc_indices[~run_start_mask(fingerprints)],
        trigram_keys[~run_start_mask(trigram_keys)] >> 36,
    )
    match_counts = np.stack(
        [np.bincount(indices, minlength=len(texts)) for indices in match_doc_indices],
        axis=1,
    )

    text_lengths = np.diff(offsets)
    ratios = np.hstack(
        [
            byte_counts / (text_lengths[:, None] + 100),
            match_counts / (word_counts[:, None] + 10),
        ]
    )
    return np.column_stack(
        [
            np.sqrt(ratios),
            np.log((text_lengths + 60) / (word_counts + 10)),
            np.log1p(word_counts),
        ]
    )


def _build_design_matrix(
    signals: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    standardized = (signals - means) / scales
    return np.column_stack(
        [standardized, np.maximum(standardized, 0), np.ones(len(signals))]
    )


def _fit_model(signals: np.ndarray, labels: np.ndarray) -> QualityModel:
    means = signals.sum(axis=0) / max(len(labels), 1)
    scales = (
        np.sqrt(np.square(signals - means).sum(axis=0) / max(len(labels), 1)) + 0.05
    )
    design_matrix = _build_design_matrix(signals, means, scales)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = log_loss(design_matrix @ weights, labels)
        return (
            loss + _L2_PENALTY * (weights @ weights),
            errors @ design_matrix + 2 * _L2_PENALTY * weights,
        )

    training_logit = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    return QualityModel(
        means, scales, minimize(objective, design_matrix.shape[1]), training_logit
    )
