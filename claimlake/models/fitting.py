"""Fit linear models on labelled rows and return their predictions as SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REGULARISATION = 0.01


def _examples(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    feature_array = F.expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    labelled = df.filter(f"({label}) IS NOT NULL")
    return labelled.select(
        array_to_vector(feature_array), F.expr(f"double({label})")
    ).toDF("features", "label")


def _linear_sql(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> str:
    terms = (
        f"{float(w)!r}D * double({x})" for w, x in zip(weights, features, strict=True)
    )
    return f"({' + '.join([f'{intercept!r}D', *terms])})"


def fit_probability(df: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit a logistic regression on a boolean label and return its prediction as a SQL expression.

    Falls back to the Laplace-smoothed positive rate if either class is missing.
    """
    positive_count, label_count = df.selectExpr(
        f"count_if({label})", f"count({label})"
    ).first()
    if positive_count in (0, label_count):
        return f"{(positive_count + 1) / (label_count + 2)!r}D"
    estimator = LogisticRegression(regParam=_REGULARISATION, tol=1e-4)
    model = estimator.fit(_examples(df, features, label))
    return f"1 / (1 + exp(-{_linear_sql(features, model.coefficients.toArray(), model.intercept)}))"


def fit_value(df: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit a ridge regression and return its prediction as a SQL expression.

    Falls back to the label's value if it is constant, or to 0 if no rows are labelled.
    """
    min_label, max_label = df.selectExpr(f"min({label})", f"max({label})").first()
    if min_label == max_label:
        return f"{min_label or 0.0!r}D"
    estimator = LinearRegression(regParam=_REGULARISATION, solver="normal")
    model = estimator.fit(_examples(df, features, label))
    return _linear_sql(features, model.coefficients.toArray(), model.intercept)
