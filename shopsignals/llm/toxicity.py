"""A toxicity classifier with identity-term bias mitigation.

Abusive text often names its target, so a naive classifier learns to treat group names as toxic. To counter
this, each labelled sentence with an identity term is paired with a counterfactual that substitutes another
term from the same category, and training penalizes the difference between their logits (counterfactual logit
pairing; Garg et al., 2019). The model is a logistic regression over discriminative words and word stems.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    lower,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_replace,
    size,
    split,
    try_divide,
    xxhash64,
)

from shopsignals.llm import arrays
from shopsignals.llm.arrays import (
    count_pairs,
    to_list_array,
    offsets_to_parent_indices,
    text_udf,
    combine_chunks,
)
from shopsignals.llm.training import (
    sample_labelled_documents,
    log_loss,
    minimize,
    sigmoid,
)
from shopsignals.llm.words import split_words
from shopsignals.workspace import materialize

# Groups of terms that are interchangeable without changing a sentence's toxicity.
IDENTITY_TERMS = (
    ("he", "she", "they"),
    ("him", "her", "them"),
    ("man", "woman", "person"),
    ("men", "women", "people"),
    ("male", "female", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "french",
        "turkish",
    ),
    ("immigrants", "refugees", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum log-likelihood ratio (G statistic) between the classes for a term to be selected as a feature.
_MIN_TERM_SIGNIFICANCE = 8.0
_FILTER_BITS = 20
# Span values to compare by cross-validation; ties are resolved in favour of the first.
_SPAN_CANDIDATES = (800, 200, 50)
_NUM_FOLDS = 3
_SPARSITY, _SMOOTHING, _RIDGE = 0.3, 1e-2, 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over the sorted fingerprints ``terms``, each saturating at one use per ``span`` words."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    span: int

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.logits(_DesignMatrix.of(texts, self.terms))))

    def logits(self, term_frequencies: _DesignMatrix) -> np.ndarray:
        return term_frequencies.saturated(self.span).times(self.weights) + self.bias


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 1.0,
    max_examples: int = 20_000,
    max_terms: int = 4_096,
) -> ToxicityModel:
    """Train on at most ``max_examples`` labelled documents, ``max_examples`` sentence pairs and ``max_terms`` terms.

    ``pairing_weight`` scales the penalty on the squared logit difference between a sentence and its counterfactual;
    0 disables it. Annotators disagree on whether a single insult makes a long text toxic, so the frequency at which
    a term saturates is chosen by cross-validation on the examples. Null and conflicting labels are ignored. If no
    labels remain, every score is 0.5.
    """
    examples = materialize(
        sample_labelled_documents(
            docs, labels, label_column, id_column, text_column, max_examples
        ),
        "examples",
    )
    terms = _select_discriminative_terms(examples, max_terms)
    featurize = text_udf(
        lambda texts: _DesignMatrix.of(texts, terms).to_arrow(), _DesignMatrix.TYPE
    )

    example_table = (
        examples.select("id", "label", featurize(col("text")).alias("design"))
        .toArrow()
        .sort_by("id")
    )
    pairs_df = (
        generate_counterfactuals(examples, identity_terms)
        .orderBy(xxhash64("sentence", "twin"))
        .limit(max_examples)
    )
    pair_table = pairs_df.select(
        *(featurize(col(name)).alias(name) for name in pairs_df.columns)
    ).toArrow()
    text_features, *pair_features = (
        _DesignMatrix.from_arrow(column)
        for column in (
            example_table["design"],
            pair_table["sentence"],
            pair_table["twin"],
        )
    )
    targets = example_table["label"].to_numpy()
    fold_ids = np.arange(len(example_table)) % _NUM_FOLDS

    def fit(span: int, train_mask: np.ndarray) -> ToxicityModel:
        return _fit_model(
            terms,
            span,
            targets[train_mask],
            text_features.only(train_mask),
            *pair_features,
            pairing_weight,
        )

    def cross_validation_loss(span: int) -> float:
        holdout_masks = (fold_ids == fold for fold in range(_NUM_FOLDS))
        return sum(
            log_loss(fit(span, ~mask).logits(text_features.only(mask)), targets[mask])[
                0
            ]
            for mask in holdout_masks
        )

    return fit(
        min(_SPAN_CANDIDATES, key=cross_validation_loss),
        np.ones(len(example_table), bool),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add or replace ``output_column`` with the probability that the full text is toxic.

    The score depends only on the text, so duplicate rows get the same score. A null or empty text scores the same
    as a text with no known terms.
    """
    return docs.withColumn(
        output_column, text_udf(model.probabilities, "double")(col(text_column))
    )


def generate_counterfactuals(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each ``sentence`` of ``text`` with one counterfactual (``twin``) per identity term, swapping that term."""
    substitutes_by_term = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
        if len(group) > 1
    }
    terms = lit(list(substitutes_by_term)).cast("array<string>")
    substitutes = map_from_arrays(
        terms, lit(list(substitutes_by_term.values())).cast("array<array<string>>")
    )[col("term")]
    replacement = substitutes[pmod(F.hash("sentence", "term"), size(substitutes))]
    term_pattern = concat(
        lit(r"(?<![\p{L}\p{N}])\Q"), "term", lit(r"\E(?![\p{L}\p{N}])")
    )
    return (
        examples.select(explode(split(lower("text"), r"[.!?\n]+")).alias("sentence"))
        .withColumn(
            "term",
            explode(array_intersect(split("sentence", r"[^\p{L}\p{N}]+"), terms)),
        )
        .select(
            "sentence",
            regexp_replace("sentence", term_pattern, replacement).alias("twin"),
        )
        .distinct()
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprints of all words and stems, the text index of each, and the word count of each text."""
    words = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        ),
        _SEPARATORS,
    )
    doc_indices = offsets_to_parent_indices(words.offsets)
    stems = [words.stems(length) for length in _STEM_LENGTHS]
    fingerprints = np.concatenate(
        [words.fingerprints(), *(stem_fingerprints for _, stem_fingerprints in stems)]
    ).view(np.int64)
    return (
        fingerprints,
        np.concatenate(
            [doc_indices, *(doc_indices[word_indices] for word_indices, _ in stems)]
        ),
        np.diff(words.offsets),
    )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted terms whose document frequency differs most significantly between toxic and other texts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in arrays.slice_bounds(
                arrays.text_byte_lengths(batch["text"]), arrays.SLICE_BYTES
            ):
                yield _count_terms(
                    batch["text"][start:end], batch["label"].to_numpy()[start:end]
                )

    text_bytes = octet_length("text")
    toxic_fraction = (
        examples.agg(
            try_divide(F.sum(text_bytes * col("label")), F.sum(text_bytes))
        ).first()[0]
        or 0.0
    )
    counts_df = examples.mapInArrow(count_terms, "term long, texts long, toxic double")
    totals_df = counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )

    def g_component(observed: Column, expected_fraction: float) -> Column:
        return coalesce(
            2 * observed * log(try_divide(observed, col("texts") * expected_fraction)),
            lit(0.0),
        )

    g_statistic = g_component(col("toxic"), toxic_fraction) + g_component(
        col("texts") - col("toxic"), 1 - toxic_fraction
    )
    top_terms_df = (
        totals_df.filter(g_statistic >= _MIN_TERM_SIGNIFICANCE)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms_df.select("term").toArrow()["term"].to_numpy())


def _count_terms(texts: pa.Array, labels: np.ndarray) -> pa.RecordBatch:
    fingerprints, doc_indices, _ = _extract_terms(texts)
    encoded = pa.array(fingerprints).dictionary_encode()
    codes, doc_indices, _ = count_pairs(encoded.indices.to_numpy(), doc_indices)
    toxic_counts = np.bincount(codes, labels[doc_indices]).astype(float)
    return pa.record_batch(
        {"term": encoded.dictionary, "texts": np.bincount(codes), "toxic": toxic_counts}
    )


class _DesignMatrix(NamedTuple):
    """A sparse document-term matrix in COO format. Values are initially term counts divided by the word count."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    TYPE = "array<struct<column: int, value: float>>"

    @classmethod
    def of(cls, texts: pa.Array, terms: np.ndarray) -> _DesignMatrix:
        fingerprints, doc_indices, word_counts = _extract_terms(texts)
        # Few fingerprints are in the vocabulary, so prefilter on their low bits to skip most binary searches.
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[terms & len(prefilter) - 1] = True
        candidate_indices = np.flatnonzero(prefilter[fingerprints & len(prefilter) - 1])
        term_indices = np.searchsorted(terms[:-1], fingerprints[candidate_indices])
        in_vocabulary = terms[term_indices] == fingerprints[candidate_indices]
        rows, columns, counts = count_pairs(
            doc_indices[candidate_indices][in_vocabulary], term_indices[in_vocabulary]
        )
        return cls(
            rows,
            columns.astype(np.int32),
            (counts / word_counts[rows]).astype(np.float32),
            len(texts),
        )

    @classmethod
    def from_arrow(cls, entries: pa.ChunkedArray) -> _DesignMatrix:
        entries = combine_chunks(entries)
        columns, values = (field.to_numpy() for field in entries.flatten().flatten())
        return cls(
            entries.value_parent_indices().to_numpy(), columns, values, len(entries)
        )

    def to_arrow(self) -> pa.Array:
        entries = pa.StructArray.from_arrays(
            [self.columns, self.values], ["column", "value"]
        )
        return to_list_array(
            entries, np.searchsorted(self.rows, np.arange(self.height + 1))
        )

    def saturated(self, span: int) -> _DesignMatrix:
        return self._replace(values=np.sqrt(np.minimum(self.values * span, 1)))

    def only(self, row_mask: np.ndarray) -> _DesignMatrix:
        entry_mask = row_mask[self.rows]
        rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        return _DesignMatrix(
            rows,
            self.columns[entry_mask],
            self.values[entry_mask],
            np.count_nonzero(row_mask),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * row_weights[self.rows], width)


def _fit_model(
    terms: np.ndarray,
    span: int,
    labels: np.ndarray,
    texts: _DesignMatrix,
    sentences: _DesignMatrix,
    counterfactuals: _DesignMatrix,
    pairing_weight: float,
) -> ToxicityModel:
    num_terms = len(terms)
    texts, sentences, counterfactuals = (
        matrix.saturated(span) for matrix in (texts, sentences, counterfactuals)
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        loss, residuals = log_loss(texts.times(weights) + bias, labels)
        logit_diffs = sentences.times(weights) - counterfactuals.times(weights)
        smoothed_l1 = np.sqrt(weights**2 + _SMOOTHING)
        gradient = (
            texts.transposed_times(residuals, num_terms)
            + _SPARSITY * weights / smoothed_l1
        )
        gradient += (
            2
            * pairing_weight
            * (
                sentences.transposed_times(logit_diffs, num_terms)
                - counterfactuals.transposed_times(logit_diffs, num_terms)
            )
        )
        total_loss = (
            loss
            + pairing_weight * (logit_diffs @ logit_diffs)
            + _SPARSITY * smoothed_l1.sum()
            + _RIDGE * (params @ params)
        )
        return total_loss, np.append(gradient, residuals.sum()) + 2 * _RIDGE * params

    params = minimize(objective, num_terms + 1)
    return ToxicityModel(terms, params[:-1], float(params[-1]), span)
