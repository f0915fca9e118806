"""Reproducible stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlake.operators import aggregate

_HASH_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, size_expr: str, seed: int
) -> DataFrame:
    """Sample each stratum without replacement, adding `stratum_size` and `sample_size` columns.

    `size_expr` is a SQL expression over the strata columns and `stratum_size`. Rows with the lowest
    seeded hashes of `id_col` are selected, so the result is independent of row order. The hash's
    leading bits split each stratum into uniform buckets, and only the buckets needed to fill the
    sample are ranked, each in its own window partition.
    """
    strata_sql = ", ".join(strata)
    hash_expr = f"xxhash64({seed}L, {strata_sql}, {id_col})"
    bucketed = df.selectExpr(
        "*", f"shiftright({hash_expr}, {64 - _HASH_BUCKET_BITS}) AS _lot"
    )
    bucket_counts = aggregate(bucketed, [*strata, "_lot"], _rows="count(*)").selectExpr(
        "*",
        f"sum(_rows) OVER (PARTITION BY {strata_sql} ORDER BY _lot) - _rows AS _before",
        f"sum(_rows) OVER (PARTITION BY {strata_sql}) AS stratum_size",
    )
    selected_buckets = bucket_counts.selectExpr(
        "*", f"{size_expr} AS sample_size"
    ).filter("_before < sample_size")
    bucket_window = f"PARTITION BY {strata_sql}, _lot ORDER BY {hash_expr}, {id_col}"
    return (
        bucketed.join(selected_buckets, [*strata, "_lot"])
        .selectExpr("*", f"_before + row_number() OVER ({bucket_window}) AS _turn")
        .filter("_turn <= sample_size")
        .selectExpr(*df.columns, "stratum_size", "sample_size")
    )
