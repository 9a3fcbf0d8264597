"""Fit MLlib linear models on scalar feature columns."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear_term(
    estimator: Estimator, training_df: DataFrame, features: Sequence[str]
) -> Column:
    """Fit a linear or logistic regression and return its linear predictor: intercept plus weighted ``features``.

    Scoring with this expression needs no vector columns and stays within whole-stage code generation.
    """
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            training_df
        )
    )
    weights = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum(
        (weight * F.col(name) for weight, name in weights), F.lit(model.intercept)
    )
