"""Minimum covariance determinant (MCD) estimation for any number of cohorts, without sampling.

The estimate is the mean and covariance of the most tightly clustered half of a cohort. It is computed
with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the half nearest to the
current estimate, then refit. Each step aggregates moments into narrow distance buckets, so a cohort of
any size is reduced to a few hundred rows for its task and its points are never sorted.

Every covariance is regularized by adding the identity matrix, so it stays non-singular when a coordinate
is constant across half the rows. Vectors must therefore be scaled so that one unit is the smallest
meaningful difference.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimlake.llm.workers import prepare_workers
from claimlake.operators import aggregate, union_all
from claimlake.operators.joins import lookup
from claimlake.sources.scratch import materialize

_ESTIMATE_SCHEMA = "cohort string, center array<double>, whitener array<double>, log_det double, gain double"
_SHELLS_PER_E_FOLD = 16
_REWEIGHTING_LEVEL = 0.975
_NORMAL_INTERQUARTILE_RANGE = 1.349


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, degrees_of_freedom / 2
    powers = (shape + term for term in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection. This is the squared distance cutoff for normal vectors."""
    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def squared_distance(vector: str, center: str, whitener: str, dimensions: int) -> str:
    """Build SQL for the squared Mahalanobis distance. `whitener` is the row-major inverse Cholesky factor."""
    whitened = (
        " + ".join(
            f"{whitener}[{row * dimensions + column}] * ({vector}[{column}] - {center}[{column}])"
            for column in range(row + 1)
        )
        for row in range(dimensions)
    )
    return " + ".join(f"pow({coordinate}, 2)" for coordinate in whitened)


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Compute initial estimates from per-coordinate quartiles. Values are rounded to keep aggregation state small."""
    axes = range(dimensions)
    quartiles = {
        f"q{i}": f"percentile(rint(vector[{i}] * 8) / 8, array(0.25, 0.5, 0.75))"
        for i in axes
    }
    scales = [
        f"1 / hypot(1, (q{i}[2] - q{i}[0]) / {_NORMAL_INTERQUARTILE_RANGE})"
        for i in axes
    ]
    return aggregate(points, ["cohort"], **quartiles).selectExpr(
        "cohort",
        f"array({', '.join(f'q{i}[1]' for i in axes)}) AS center",
        f"array({', '.join(scales[i] if i == j else '0D' for i in axes for j in axes)}) AS whitener",
        "double('Infinity') AS log_det",
    )


def _refine_estimates(
    points: DataFrame,
    estimates: DataFrame,
    dimensions: int,
    squared_radius: float,
    support_fraction: float,
) -> DataFrame:
    """Refit each cohort on its nearest half plus any other points within `squared_radius`.

    A consistency correction scales the covariance for a normal distribution truncated to `support_fraction`.
    """
    distance_expr = squared_distance("vector", "center", "whitener", dimensions)
    products = [
        f"vector[{i}] * vector[{j}]"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    ]
    terms = ["1D", *(f"vector[{i}]" for i in range(dimensions)), *products]
    distance_buckets = aggregate(
        lookup(points, estimates, "cohort", how="inner"),
        [
            "cohort",
            "log_det",
            f"floor({_SHELLS_PER_E_FOLD} * ln(0.01 + {distance_expr})) AS shell",
        ],
        moments=f"array({', '.join(f'sum({term})' for term in terms)})",
    )
    correction = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )

    def fit_cohort(cohort: pa.Table) -> pa.Table:
        cohort = cohort.sort_by("shell")
        moments = np.stack(cohort["moments"].to_numpy())
        counts = moments[:, 0]
        support_size = (counts.sum() + dimensions + 1) / 2
        weights = np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
        weights[
            np.exp(cohort["shell"].to_numpy() / _SHELLS_PER_E_FOLD) < squared_radius
        ] = 1
        means = weights @ moments[:, 1:] / (weights @ counts)
        center = means[:dimensions]
        upper = np.zeros((dimensions, dimensions))
        upper[np.triu_indices(dimensions)] = means[dimensions:]
        covariance = upper + np.triu(upper, 1).T - np.outer(center, center)
        cholesky_factor = np.linalg.cholesky(
            correction * covariance + np.eye(dimensions)
        )
        log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
        estimate = {
            "cohort": cohort["cohort"][0].as_py(),
            "center": center,
            "whitener": np.linalg.inv(cholesky_factor).ravel(),
            "log_det": log_det,
            "gain": cohort["log_det"][0].as_py() - log_det,
        }
        return pa.Table.from_pylist([estimate])

    return distance_buckets.groupBy("cohort").applyInArrow(fit_cohort, _ESTIMATE_SCHEMA)


def fit_mcd(points: DataFrame, dimensions: int, tolerance: float = 0.01) -> DataFrame:
    """Fit the reweighted MCD `center` and `whitener` for each `cohort`. Every `vector` must be finite.

    A cohort converges when a step reduces its log determinant by less than `tolerance`. `points` is
    scanned once per step, so it should be materialized.
    """
    prepare_workers(points.sparkSession)
    active = materialize(_initial_estimates(points, dimensions))
    converged = [active.limit(0)]
    while not active.isEmpty():
        refined = materialize(_refine_estimates(points, active, dimensions, 0.0, 0.5))
        converged.append(refined.filter(f"gain < {tolerance}"))
        active = refined.filter(f"gain >= {tolerance}")
    squared_radius = chi_square_quantile(_REWEIGHTING_LEVEL, dimensions)
    reweighted = _refine_estimates(
        points, union_all(converged), dimensions, squared_radius, _REWEIGHTING_LEVEL
    )
    return reweighted.select("cohort", "center", "whitener")
