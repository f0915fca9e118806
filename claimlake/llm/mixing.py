"""Mix sources to target weights using Poisson resampling.

Sources below their target weight are upsampled, and those above it are downsampled. One Poisson draw
per document handles both cases without ranking rows within a source. Draws are seeded by a hash, so a
retried task produces the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import join_as_struct, unused_column_name, hash_uniform
from claimlake.operators import aggregate
from claimlake.operators.joins import lookup
from claimlake.sources.scratch import materialize


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `probability`.

    Terms are computed in log space to avoid underflow for large means. The sum is truncated where the
    remaining tail probability is below double precision.
    """

    def add_term(acc: Column, next_count: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["log_term"] + F.log(mean / next_count)).alias("log_term"),
            cdf.alias("below"),
            (acc["count"] + (cdf <= probability).cast("long")).alias("count"),
        )

    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 10))
    initial = F.struct(
        (-mean).alias("log_term"),
        F.lit(0.0).alias("below"),
        F.expr("0L").alias("count"),
    )
    return F.when(mean > 0, F.aggregate(counts, initial, add_term)["count"]).otherwise(
        0
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    smoothing_exponent: float = 0.5,
) -> DataFrame:
    """Return each `source` with its text size in `bytes`, its `target_share` and the required sampling `rate`.

    The target size is `epochs` times the input bytes. `weights` are normalized over the sources that have
    text, and unlisted sources are dropped from the mix. By default, a source's weight is its bytes raised
    to `smoothing_exponent`. Null is treated as a separate source, and a source with no text has rate 0.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("weights and epochs must not be negative")
    source_sizes = aggregate(
        docs, ["source"], bytes="coalesce(sum(octet_length(text)), 0)"
    )
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("bytes", smoothing_exponent))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        target_weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        weighted = lookup(source_sizes, target_weights, "source", null_safe=True)
    weighted = materialize(
        weighted.withColumn("weight", F.expr("if(bytes > 0, coalesce(weight, 0), 0)"))
    )
    total_bytes, total_weight = weighted.selectExpr("sum(bytes)", "sum(weight)").first()
    share = F.col("weight") / (total_weight or 1)
    rate = share * epochs * (total_bytes or 0) / F.greatest("bytes", F.lit(1))
    return weighted.select(
        "source", "bytes", share.alias("target_share"), rate.alias("rate")
    )


def replicate(
    docs: DataFrame, rates: DataFrame, seed: int = 0, copy: str | None = "copy"
) -> DataFrame:
    """Replicate each row by a Poisson draw with its source's `rate` as the mean, then shuffle the row order.

    If set, `copy` names a column holding each replica's 0-based index. Counts and order are determined
    by `seed`, `doc_id`, `source` and `text`, so duplicate rows get the same draw. Sources without a rate
    are dropped.
    """
    tmp_col = unused_column_name(docs)
    hash_cols = (F.lit(seed), F.col("doc_id"), F.col("source"), F.col("text"))
    with_rates = join_as_struct(
        docs,
        rates.select("source", "rate"),
        {"source": F.col("source")},
        tmp_col,
        "inner",
    )
    with_counts = with_rates.withColumn(
        tmp_col, poisson_quantile(F.col(tmp_col)["rate"], hash_uniform(*hash_cols))
    )
    copies = with_counts.withColumn(
        tmp_col, F.expr(f"explode(if({tmp_col} > 0, sequence(0, {tmp_col} - 1), NULL))")
    )
    shuffled = copies.orderBy(F.xxhash64(tmp_col, *hash_cols))
    return (shuffled.withColumn(copy, F.col(tmp_col)) if copy else shuffled).drop(
        tmp_col
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
    copy: str | None = "copy",
) -> DataFrame:
    """Resample and shuffle the corpus so that each source's expected share of the bytes matches its target."""
    return replicate(docs, compute_sampling_rates(docs, weights, epochs), seed, copy)
