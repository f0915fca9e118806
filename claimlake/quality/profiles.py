"""Single-pass profiling of the batch feed. Only fixed-size sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import open_dataset
from claimlake.feeds import CLAIMS_BATCH
from claimlake.feeds.claims import BATCH_HEADER
from claimlake.functions.sketches import distinct_sketch
from claimlake.operators import aggregate

# This many counters keep the frequent-items sketch's error below 0.05% of all occurrences.
_COUNTERS = 10_000

_KEYS = {
    "provider": "array(provider_id)",
    "member": "array(member_id)",
    "diagnosis": "icd10_codes",
    "procedure": "cpt_codes",
}


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw batch column: exact null count and max length, and approximate distinct count."""
    column_stats_expr = ", ".join(f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({name}) AS null_count,
            max(length({name})) AS max_length,
            hll_sketch_estimate({distinct_sketch(name)}) AS distinct_estimate
        )""" for name in BATCH_HEADER.values())
    return (
        open_dataset(spark, data_dir)
        .raw(CLAIMS_BATCH)
        .selectExpr(f"inline(array({column_stats_expr}))")
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: providers, members and codes with at least `share` of their kind's occurrences.

    The threshold is set 10% below `share` so that estimation error cannot cause false negatives.
    """
    threshold = share * 0.9
    map_entries = ", ".join(f"'{kind}', {values}" for kind, values in _KEYS.items())
    occurrences_df = (
        open_dataset(spark, data_dir)
        .conformed(CLAIMS_BATCH)
        .selectExpr(f"explode(map({map_entries})) AS (key_kind, keys)")
        .selectExpr("key_kind", "explode(keys) AS key")
        .filter("key IS NOT NULL")
    )
    top_keys_df = aggregate(
        occurrences_df,
        ["key_kind"],
        leaders=f"approx_top_k(key, {int(2 / threshold)}, {max(_COUNTERS, int(100 / share))})",
        total_count="count(*)",
    )
    candidates_df = top_keys_df.selectExpr(
        "key_kind", "inline(leaders) AS (key_value, count_estimate)", "total_count"
    )
    return candidates_df.filter(f"count_estimate >= {threshold}D * total_count")
