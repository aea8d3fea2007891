"""Regularised linear and logistic regression with features defined as SQL expressions.

Both have a unique optimum, so the fit doesn't depend on how the training data is partitioned. A fitted
model is applied as a plain column expression, which keeps scoring within whole-stage codegen.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

Features = Mapping[str, str]


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with an intercept and one weight per named feature. Null features are treated as 0."""

    features: Features
    intercept: float
    weights: Mapping[str, float]

    @property
    def prediction(self) -> Column:
        terms = [
            f"{weight!r}D * {_double_or_zero(self.features[name])}"
            for name, weight in self.weights.items()
        ]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    @property
    def probability(self) -> Column:
        return 1 / (1 + exp(-self.prediction))


def fit_linear(
    rows: DataFrame, features: Features, label: str, penalty: float = 0.01
) -> LinearModel:
    """Fit a ridge regression to the SQL expression `label`, solved in a single pass."""
    estimator = GeneralizedLinearRegression(family="gaussian", regParam=penalty)
    return _fit(rows, features, label, estimator, constant=lambda count, mean: mean)


def fit_logistic(
    rows: DataFrame, features: Features, label: str, penalty: float = 0.01
) -> LinearModel:
    """Fit a logistic regression to the boolean SQL expression `label`, in a few passes of Newton's method."""

    def smoothed_log_odds(count: int, mean: float) -> float:
        return math.log((count * mean + 1) / (count * (1 - mean) + 1))

    estimator = GeneralizedLinearRegression(family="binomial", regParam=penalty)
    return _fit(rows, features, label, estimator, constant=smoothed_log_odds)


def _fit(
    rows: DataFrame,
    features: Features,
    label: str,
    estimator: GeneralizedLinearRegression,
    constant: Callable[[int, float], float],
) -> LinearModel:
    """Fit the estimator, falling back to an intercept-only model if the labels are missing or all identical."""
    feature_array = expr(f"array({', '.join(map(_double_or_zero, features.values()))})")
    training_df = rows.select(
        array_to_vector(feature_array).alias("features"),
        expr(f"double({label}) AS label"),
    ).persist()
    try:
        count, min_label, max_label = training_df.selectExpr(
            "count(*)", "min(label)", "max(label)"
        ).first()
        if min_label == max_label:
            return LinearModel(features, float(constant(count, min_label or 0.0)), {})
        model = estimator.fit(training_df)
        return LinearModel(
            features,
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist())),
        )
    finally:
        training_df.unpersist()


def _double_or_zero(expression: str) -> str:
    return f"coalesce(double({expression}), 0)"
