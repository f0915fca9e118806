"""Investigator verdicts on claims, and evaluation of the fixed fraud rules against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import open_dataset
from claimlake.functions import money_sum
from claimlake.functions.risk import FRAUD_FLAG, FRAUD_SCORE
from claimlake.operators import aggregate
from claimlake.plans.gold import current_claims


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each claim's `verdict` from its latest conclusive review. Ties resolve to fraud."""
    latest_is_fraud = "max(reviewed_at) FILTER (WHERE is_fraud) <=> max(reviewed_at)"
    return aggregate(
        reviews.filter("is_fraud IS NOT NULL"), ["claim_id"], verdict=latest_is_fraud
    )


def fraud_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fixed fraud rules against the verdicts, grouped by score and flag.

    `hit_rate` is the fraction of claims with a verdict that were fraud. `fraud_share` is the
    fraction of all confirmed fraud that falls in the group.
    """
    dataset = open_dataset(spark, data_dir)
    claims = current_claims(dataset, "claim_id", "amount", "status")
    rule_stats = aggregate(
        claims.join(get_latest_verdicts(dataset.reviews()), "claim_id", "left"),
        [f"{FRAUD_SCORE} AS fraud_score", f"{FRAUD_FLAG} AS fraud_flag"],
        claim_count="count(*)",
        judged_count="count(verdict)",
        fraud_count="count_if(verdict)",
        fraud_amount=money_sum("amount", where="verdict"),
    )
    return rule_stats.selectExpr(
        "*",
        "try_divide(fraud_count, judged_count) AS hit_rate",
        "try_divide(fraud_count, sum(fraud_count) OVER ()) AS fraud_share",
    )
