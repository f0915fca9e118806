"""Joins that stay parallel under key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators import aggregate
from claimlake.sources.scratch import materialize


def skew_join_key(key: str) -> str:
    """Wrap a join key in an identity expression that forces a separate shuffle.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. A side that was just grouped by the key would otherwise reuse its
    partitioning, leaving the hot key in a single task.
    """
    return f"greatest({key}, {key})"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys`, using null-safe equality if `null_safe` is set.

    Spark broadcasts `lookup_df` only if its measured size is small, and otherwise splits skewed partitions.
    """
    value_cols = (name for name in lookup_df.columns if name not in keys)
    keyed = lookup_df.selectExpr(
        *(f"{skew_join_key(name)} AS _key_{name}" for name in keys), *value_cols
    )
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(f"{name} {operator} _key_{name}" for name in keys)
    return df.join(keyed, F.expr(condition), how).drop(
        *(f"_key_{name}" for name in keys)
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, *keys: str, block_rows: int = 256
) -> DataFrame:
    """Inner join with salting for keys that have many rows on both sides. Each side is scanned twice.

    AQE detects skew by input size, so it misses small keys with quadratic output. Both sides of such
    a key are salted into blocks, and each pair of blocks is joined independently.
    """
    num_blocks = f"ceil(count(*) / {block_rows})"
    block_counts = aggregate(left, keys, _lefts=num_blocks).join(
        aggregate(right, keys, _rights=num_blocks), list(keys)
    )
    skewed_keys = materialize(block_counts.filter("_lefts * _rights > 1"))
    if skewed_keys.isEmpty():
        return lookup(left, right, *keys, how="inner")
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*keys, "_left", "_right"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return lookup(df, skewed_keys, *keys).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({salt_col}s, 1)) AS {salt_col}",
            f"explode(sequence(0, coalesce({other_salt_col}s, 1) - 1)) AS {other_salt_col}",
        )

    left_salted = salt_and_replicate(left, "_left", "_right").repartition(
        num_partitions, *salted_keys
    )
    right_salted = salt_and_replicate(right, "_right", "_left").repartition(
        num_partitions, *salted_keys
    )
    return left_salted.join(right_salted, salted_keys).drop("_left", "_right")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key appears in `keys_df`, using a null-safe semi join.

    This filters a stored table to the keys in a batch, without a shuffle if the batch is small.
    """
    distinct_keys = keys_df.selectExpr(*keys).distinct()
    return lookup(df, distinct_keys, *keys, how="left_semi", null_safe=True)


def as_of_join(
    dates: DataFrame, changes: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Return the latest change on or before each distinct (key, date) in `dates`.

    `changes` must have at most one row per key and date. Both inputs are unioned into one timeline
    per key, bounded by the date range, which avoids joining every date to all of a key's changes.
    """
    value_cols = ", ".join(
        name for name in changes.columns if name not in (key, date_col)
    )
    timeline = changes.selectExpr(
        key, date_col, f"struct({value_cols}) AS _change"
    ).unionByName(dates.selectExpr(key, date_col).distinct(), allowMissingColumns=True)
    window = f"PARTITION BY {key} ORDER BY {date_col}, _change IS NULL ROWS UNBOUNDED PRECEDING"
    forward_filled = timeline.selectExpr(
        "*", f"last(_change, true) OVER ({window}) AS _held"
    )
    return forward_filled.filter("_change IS NULL").selectExpr(key, date_col, "_held.*")
