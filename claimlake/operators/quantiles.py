"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from claimlake.operators import aggregate

# Bins are about 0.4% wide, so even the full decimal range needs only thousands of them.
_BINS_PER_LOG_UNIT = 256


def exact_quantiles(
    rows: DataFrame, key: str, value: str, **quantiles: Fraction
) -> DataFrame:
    """Return each key's `row_count` n and, for each named quantile q, the value at rank ceil(q * n).

    Key and value must not be null. A histogram locates the bin containing each target rank, and
    only the distinct values in those bins are sorted.
    """
    ranks = {
        name: f"greatest(1, (row_count * {q.numerator} + {q.denominator - 1}) div {q.denominator})"
        for name, q in quantiles.items()
    }
    bin_expr = f"floor(signum({value}) * log1p(abs({value})) * {_BINS_PER_LOG_UNIT})"
    value_counts = aggregate(
        rows, [key, value, f"coalesce({bin_expr}, 0) AS _band"], _rows="count(*)"
    )
    histogram = aggregate(value_counts, [key, "_band"], _size="sum(_rows)").selectExpr(
        "*",
        f"sum(_size) OVER (PARTITION BY {key} ORDER BY _band) - _size AS _below",
        f"sum(_size) OVER (PARTITION BY {key}) AS row_count",
    )
    target_bins = histogram.filter(
        " OR ".join(
            f"{rank} BETWEEN _below + 1 AND _below + _size" for rank in ranks.values()
        )
    )
    cumulative = value_counts.join(target_bins, [key, "_band"]).selectExpr(
        "*",
        f"_below + sum(_rows) OVER (PARTITION BY {key}, _band ORDER BY {value}) AS _up_to",
    )
    agg_exprs = {
        name: f"min({value}) FILTER (WHERE _up_to >= {rank})"
        for name, rank in ranks.items()
    }
    return aggregate(cumulative, [key, "row_count"], **agg_exprs)
