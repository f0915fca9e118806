"""DataFrame helpers for reading corpus tables and adding columns without affecting existing ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators import aggregate
from claimlake.operators.joins import lookup
from claimlake.operators.ordering import top_n_per_group
from claimlake.sources.scratch import materialize


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if it has too few input files and partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        0 < len(df.inputFiles()) < parallelism
        and df.rdd.getNumPartitions() < parallelism
    ):
        return df.repartition(parallelism)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full table `<name>.parquet` from a corpus directory."""
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def whole_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_working{i}") not in existing_names)


def join_as_struct(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Add the matching row of `lookup_df` as the struct column `output_col`, using a null-safe join.

    `on` maps the lookup table's join keys to expressions over `df`. Spark broadcasts the table only
    if its measured size is small enough, and otherwise splits skewed partitions.
    """
    struct_df = lookup_df.select(F.struct("*").alias(output_col))
    join_conditions = (
        value.eqNullSafe(F.col(output_col)[key]) for key, value in on.items()
    )
    return df.join(struct_df, reduce(and_, join_conditions), how)


def hash_uniform(*seed_cols: Column) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) derived from a hash of `seed_cols`."""
    return F.shiftrightunsigned(F.xxhash64(*seed_cols), 11) / float(1 << 53)


def stratified_sample(
    df: DataFrame, stratum: Column, seed_cols: Sequence[str], limit: int
) -> DataFrame:
    """Deterministically sample up to `limit` distinct rows per stratum, using a hash of `seed_cols`.

    Strata are counted first, so only about twice the sample size is shuffled.
    """
    hashed_df = df.select(
        F.struct("*").alias("row"),
        stratum.alias("stratum"),
        hash_uniform(*map(F.col, seed_cols)).alias("draw"),
    )
    stats_df = materialize(
        aggregate(hashed_df, ["stratum"], size="count(*)", lowest="min(draw)")
    )
    joined_df = lookup(hashed_df, stats_df, "stratum", null_safe=True)
    candidates_df = joined_df.filter(f"(draw - lowest) * size < {2 * limit}").distinct()
    return top_n_per_group(
        candidates_df, ["stratum"], ["draw", "row"], limit, "rank"
    ).select("row.*")
