"""Shared training utilities: size-limited sampling and logistic regression fitting."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from shopsignals.llm.arrays import sanitize_utf8

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MAX_ITERATIONS = 300
_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


def bounded_sample(df: DataFrame, limit: int, *hash_columns: Column | str) -> DataFrame:
    """Return the ``limit`` rows with the lowest hash of ``hash_columns``.

    Rows whose hash is far above the expected cutoff are filtered out first; otherwise every task would
    emit ``limit`` rows.
    """
    row_hash = xxhash64(*hash_columns)
    fraction = (1.1 * limit + 200) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(limit)
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str,
    text_column: str,
    limit: int,
) -> DataFrame:
    """Return at most ``limit`` rows of ``id``, ``text`` and ``label``, sampled by a hash of the id.

    Labels other than 0 and 1, and ids with conflicting labels, are dropped. For duplicate ids, the text
    that sorts first is kept.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    parsed_labels = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("double").alias("label")
    )
    label_ranges = parsed_labels.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    valid_labels = label_ranges.filter(
        col("label").isin(0, 1) & (col("label") == col("highest"))
    ).drop("highest")
    sampled = bounded_sample(valid_labels.join(texts, "id", "left_semi"), limit, "id")
    examples = (
        texts.join(broadcast(sampled), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    return examples.withColumn("text", sanitize_utf8(col("text")))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total log loss and its gradient with respect to the logits."""
    return (
        float((np.logaddexp(0, logits) - labels * logits).sum()),
        sigmoid(logits) - labels,
    )


def minimize(objective: Objective, size: int) -> np.ndarray:
    """Find the minimizer of a smooth convex ``objective``, which returns its value and gradient, using L-BFGS."""
    params = np.zeros(size)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if value - trial[0] <= _TOLERANCE * max(value, 1):
            break
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
