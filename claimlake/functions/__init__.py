"""Scalar expressions, written as Spark SQL strings.

Strings need no SparkSession, so feeds and rules can be module constants, and the same expression
works in both a DataFrame and a catalog view definition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for `groupBy` and `agg`."""
    return [F.expr(expression) for expression in expressions]


def labels_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, in the order given."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{label}' END"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({cases}))"


def money_sum(amount: str, where: str | None = None) -> str:
    """Sum amounts exactly, defaulting to 0. The decimal type stays fixed across re-aggregation."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"CAST(coalesce(sum({amount}){filter_clause}, 0) AS {MONEY_TOTAL_TYPE})"
