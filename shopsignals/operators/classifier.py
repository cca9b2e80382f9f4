"""Train, save and apply a binary classifier over numeric feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, lit

_PRIOR_WEIGHT = 1e-3
# Partial sums are merged in nondeterministic order; rounding removes that floating-point noise from the scores.
_SCORE_DIGITS = 6


def train(
    examples: DataFrame, feature_columns: Sequence[str], label_column: str, path: str
) -> LogisticRegressionModel:
    """Fit a logistic regression to the boolean ``label_column`` and save it at ``path``.

    A weak prior of one all-zero example per class keeps the model well-defined when the training set
    is empty or has a single class, as in a shop's first days.
    """
    label = col(label_column).cast("double").alias("label")
    observed = examples.select(
        _assemble_features(feature_columns), label, lit(1.0).alias("weight")
    )
    zero_vector = array_to_vector(array_repeat(lit(0.0), len(feature_columns)))
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        zero_vector, col("id").cast("double"), lit(_PRIOR_WEIGHT)
    )
    model = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=50, tol=1e-5
    ).fit(observed.union(prior))
    model.write().overwrite().save(path)
    return model


def load(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)


def score(
    df: DataFrame, feature_columns: Sequence[str], model: LogisticRegressionModel
) -> DataFrame:
    """Add ``score``, the predicted probability of the positive class."""
    probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DIGITS)
    return model.transform(df.select("*", _assemble_features(feature_columns))).select(
        *df.columns, probability.alias("score")
    )


def _assemble_features(feature_columns: Sequence[str]) -> Column:
    return array_to_vector(
        array(*(col(name).cast("double") for name in feature_columns))
    ).alias("features")
