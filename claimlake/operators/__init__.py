"""Domain-agnostic DataFrame operators that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from claimlake.functions import exprs


def aggregate(rows: DataFrame, group_by: Sequence[str], **measures: str) -> DataFrame:
    """Group by SQL expressions and compute the named SQL aggregates."""
    agg_exprs = (f"{measure} AS {name}" for name, measure in measures.items())
    return rows.groupBy(*exprs(*group_by)).agg(*exprs(*agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
