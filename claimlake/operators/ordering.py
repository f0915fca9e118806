"""Ranking, running sums and lag/lead for groups of any size.

A plain window function sends a whole group to one task. These operators either limit each group
before the shuffle, or sort it in separate partitions and then combine the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlake.functions import exprs
from claimlake.operators import aggregate
from claimlake.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit in every task before the shuffle, so a hot key stays small.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked.filter(f"{rank_col} <= {limit}")


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort `df` into evenly sized range partitions.

    Adds a partition ID (`_slice`) and a row ID (`_place`), both increasing with `order_by`.
    """
    sort_cols = exprs(*order_by)
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Number all rows from 1 by ascending `order_by`. The global window reads one row per partition."""
    partitioned = range_partition(df, order_by)
    partition_stats = aggregate(
        partitioned, ["_slice"], _rows="count(*)", _last="max(_place)"
    )
    offsets = partition_stats.selectExpr(
        "_slice", "sum(_rows) OVER (ORDER BY _slice) - _last AS _shift"
    )
    return partitioned.join(offsets, "_slice").selectExpr(
        *df.columns, f"_place + _shift AS {rank_col}"
    )


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the running sum of `value` per key in `order_by`, excluding the current row.

    `keys` may be empty, and null keys are grouped like any other value. `order_by` must have no ties.
    """
    group_expr = f"struct({', '.join([*keys, 'true AS _all'])}) AS _group"
    partitioned = range_partition(df, [*keys, *order_by]).selectExpr(
        "*", group_expr, f"bigint({value}) AS _value"
    )
    sum_template = "sum(_value) OVER (PARTITION BY {} ORDER BY {} ROWS UNBOUNDED PRECEDING) - _value"
    local_sums = partitioned.selectExpr(
        "*", f"{sum_template.format('_group, _slice', '_place')} AS _in_slice"
    )
    subtotals = aggregate(partitioned, ["_group", "_slice"], _value="sum(_value)")
    offsets = subtotals.selectExpr(
        "_group", "_slice", f"{sum_template.format('_group', '_slice')} AS _shift"
    )
    joined = local_sums.join(
        offsets.filter("_shift != 0"), ["_group", "_slice"], "left"
    )
    return joined.selectExpr(
        *df.columns, f"_in_slice + coalesce(_shift, 0) AS {output_col}"
    )


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_expr: str | None = None,
) -> DataFrame:
    """Add each row's `position` in its group, and the `previous` and `following` rows as structs.

    Key and order columns must not be null. `partition_expr` must be non-decreasing in `order_by`,
    such as a timestamp truncated to the hour. If it is omitted, `df` is range-partitioned first.
    """
    row_fields = dict.fromkeys(
        [*order_by, *(name for name in df.columns if name not in keys)]
    )
    if partition_expr is None:
        df, partition_expr = range_partition(df, [*keys, *order_by]), "_slice"
    keys_sql = ", ".join(keys)
    local_window = f"PARTITION BY {keys_sql}, _slice ORDER BY _row"
    group_window = f"PARTITION BY {keys_sql} ORDER BY _slice"

    packed = df.selectExpr(
        *keys, f"{partition_expr} AS _slice", f"struct({', '.join(row_fields)}) AS _row"
    )
    windowed = packed.selectExpr(
        "*",
        f"row_number() OVER ({local_window}) AS _position",
        f"lag(_row) OVER ({local_window}) AS _previous",
        f"lead(_row) OVER ({local_window}) AS _following",
        f"first(_row) OVER ({local_window} ROWS UNBOUNDED PRECEDING) AS _first",
    )
    boundaries = windowed.filter("_following IS NULL").selectExpr(
        *keys,
        "_slice",
        f"sum(_position) OVER ({group_window}) - _position AS _offset",
        f"lag(_row) OVER ({group_window}) AS _before",
        f"lead(_first) OVER ({group_window}) AS _after",
    )
    return windowed.join(boundaries, [*keys, "_slice"]).selectExpr(
        *keys,
        "_row.*",
        "_offset + _position AS position",
        "coalesce(_previous, _before) AS previous",
        "coalesce(_following, _after) AS following",
    )
