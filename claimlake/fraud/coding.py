"""Code co-occurrence analysis for detecting implausible and unbundled coding."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import open_dataset
from claimlake.functions.codes import code_set
from claimlake.operators import aggregate
from claimlake.operators.joins import lookup
from claimlake.plans.gold import current_claims
from claimlake.sources.scratch import materialize


def diagnosis_procedure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each diagnosis and procedure pair that co-occurs on a claim.

    Each claim is also counted under a null diagnosis and a null procedure, which act as wildcards.
    A single aggregation therefore yields pair counts, both marginals and the total claim count.
    """
    diagnoses, procedures = (
        f"array_append({code_set(column, fold_case=True)}, string(NULL))"
        for column in ("icd10_codes", "cpt_codes")
    )
    combinations = (
        current_claims(open_dataset(spark, data_dir), "icd10_codes", "cpt_codes")
        .selectExpr(f"{diagnoses} AS diagnoses", f"{procedures} AS procedures")
        .selectExpr("explode_outer(diagnoses) AS diagnosis_code", "procedures")
        .selectExpr("diagnosis_code", "explode_outer(procedures) AS procedure_code")
    )
    counts = materialize(
        aggregate(combinations, combinations.columns, pair_claims="count(*)")
    )

    pairs = counts.filter("diagnosis_code IS NOT NULL AND procedure_code IS NOT NULL")
    for code_type, other_type in (
        ("diagnosis", "procedure"),
        ("procedure", "diagnosis"),
    ):
        marginals = counts.filter(f"{other_type}_code IS NULL")
        marginals = marginals.selectExpr(
            f"{code_type}_code", f"pair_claims AS {code_type}_claims"
        )
        pairs = lookup(pairs, marginals, f"{code_type}_code")
    lift = "double(pair_claims) * all_claims / (double(diagnosis_claims) * procedure_claims)"
    with_total = pairs.withColumn(
        "all_claims", counts.selectExpr("max(pair_claims)").scalar()
    )
    return with_total.selectExpr(*pairs.columns, f"{lift} AS lift")


def procedure_bundles(
    spark: SparkSession,
    data_dir: str,
    min_claims: int = 3,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find all frequent itemsets of two or more procedures billed on the same claim."""
    claims = current_claims(open_dataset(spark, data_dir), "cpt_codes")
    baskets = materialize(claims.selectExpr(f"{code_set('cpt_codes')} AS items"))
    total_count, multi_item_count = baskets.selectExpr(
        "count(*)", "count_if(size(items) > 1)"
    ).first()
    min_count = max(min_claims, math.ceil(min_support * total_count))

    if multi_item_count < min_count:
        itemsets = baskets.limit(0).selectExpr("items", "0L AS freq")
    else:
        # FP-growth uses ceil(support * row count). Subtracting 0.5 keeps that at exactly min_count.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / multi_item_count,
            numPartitions=spark.sparkContext.defaultParallelism,
        )
        itemsets = fp_growth.fit(baskets.filter("size(items) > 1")).freqItemsets
    return itemsets.filter("size(items) > 1").selectExpr(
        "array_join(sort_array(items), ';') AS bundle",
        "size(items) AS bundle_size",
        "freq AS claim_count",
        f"try_divide(freq, {total_count}) AS support",
    )
