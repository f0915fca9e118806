"""Multi-dimensional clustering that enables data skipping on any one of several keys.

A lexicographic sort only benefits filters on the first key. Here every key but the last is split
into equal-frequency range buckets, and the last key's sort direction alternates between buckets.
This keeps adjacent rows close on all keys, even when a file spans a bucket boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.operators import aggregate
from claimlake.operators.ordering import with_exclusive_running_sum
from claimlake.sources.scratch import staged


def _range_bucket(df: DataFrame, key: str, num_buckets: int) -> Column:
    """Return the zero-based bucket index of `key` (0 for null). Collects one boundary per bucket."""
    value_counts = aggregate(
        df.filter(f"{key} IS NOT NULL"), [f"{key} AS value"], size="count(*)"
    )
    with staged(df.sparkSession, value_counts) as staged_counts:
        (total,) = staged_counts.selectExpr("coalesce(sum(size), 1)").first()
        cumulative = with_exclusive_running_sum(
            staged_counts, [], ["value"], "size", "before"
        )
        bucket_starts = aggregate(
            cumulative,
            [f"before * {num_buckets} DIV {total} AS band"],
            value="min(value)",
        )
        bounds = [row.value for row in bucket_starts.filter("band > 0").collect()]
    return (
        F.size(F.filter(F.lit(bounds), lambda bound: bound <= F.col(key)))
        if bounds
        else F.lit(0)
    )


def cluster_by(df: DataFrame, keys: Sequence[str], max_files: int) -> DataFrame:
    """Cluster `df` into at most `max_files` sorted partitions of similar size, using one shuffle.

    With k keys, a value of any key falls within the min/max range of a fraction of about
    `max_files ** (-1 / k)` of the partitions. A row hash breaks ties, so rows with identical keys
    can span partitions. `df` is scanned more than once.
    """
    if not keys or max_files < 1:
        raise ValueError("clustering needs at least one key and one file")
    *leading_keys, last_key = keys
    num_buckets, cell_id = round(max_files ** (1 / len(keys))), F.lit(0)
    for key in leading_keys:
        bucket = _range_bucket(df, key, num_buckets)
        cell_id = cell_id * num_buckets + F.when(cell_id % 2 == 0, bucket).otherwise(
            num_buckets - 1 - bucket
        )
    asc_key, desc_key = (
        F.when(cell_id % 2 == parity, F.col(last_key)) for parity in (0, 1)
    )
    order_by = (
        [cell_id, asc_key.asc(), desc_key.desc(), *leading_keys]
        if leading_keys
        else [last_key]
    )
    return df.repartitionByRange(
        max_files, *order_by, F.xxhash64(*df.columns)
    ).sortWithinPartitions(*order_by)
