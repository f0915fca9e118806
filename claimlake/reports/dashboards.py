"""Operational dashboard queries. They pre-aggregate claims and join only the dimension columns needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import open_dataset
from claimlake.feeds import MEMBERS, PROVIDERS
from claimlake.functions import money_sum
from claimlake.functions.risk import FRAUD_FLAG
from claimlake.functions.sketches import distinct_sketch, money_quantile, money_sketch
from claimlake.operators import aggregate
from claimlake.plans.gold import (
    current_claims,
    provider_monthly_summary,
    join_dimension,
)

_PIVOTED_STATUSES = ("SUBMITTED", "APPROVED", "REJECTED")


def provider_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot submitted, approved and rejected counts into columns, per provider and month.

    `_count` columns count monthly summary rows, so they are 0 or 1. `_claims` columns count the
    underlying claims. `total_amount` includes all statuses.
    """
    measures = {
        f"{status.lower()}_{suffix}": f"sum(if(status = '{status}', {value}, 0))"
        for suffix, value in (("count", "1"), ("claims", "claim_count"))
        for status in _PIVOTED_STATUSES
    }
    return aggregate(
        provider_monthly_summary(spark, data_dir),
        ["provider_id", "month_start"],
        **measures,
        total_amount="sum(total_amount)",
    )


def fraud_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of high-risk and normal claims per plan type."""
    dataset = open_dataset(spark, data_dir)
    member_totals_df = aggregate(
        current_claims(dataset, "member_id", "amount", "status"),
        ["member_id", f"{FRAUD_FLAG} AS fraud_flag"],
        claims="count(*)",
        amount="sum(amount)",
    )
    return aggregate(
        join_dimension(dataset, member_totals_df, MEMBERS, "plan_type"),
        ["plan_type", "fraud_flag"],
        claim_count="sum(claims)",
        total_amount=money_sum("amount"),
    )


def claims_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current claims per provider. Unknown providers are grouped under a null ID."""
    dataset = open_dataset(spark, data_dir)
    counts_df = aggregate(
        current_claims(dataset, "provider_id"), ["provider_id"], claims="count(*)"
    )
    return aggregate(
        join_dimension(dataset, counts_df, PROVIDERS),
        ["provider_id"],
        claim_count="sum(claims)",
    )


def amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count and total amount per filing month."""
    return aggregate(
        current_claims(open_dataset(spark, data_dir), "claim_date", "amount"),
        ["trunc(claim_date, 'month') AS month_start"],
        claim_count="count(*)",
        total_amount=money_sum("amount"),
    )


def approx_provider_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's distinct member count, per quarter and overall.

    The row with a null quarter is the overall total. It merges the quarterly sketches, so members
    seen in multiple quarters are counted once.
    """
    claims_df = current_claims(
        open_dataset(spark, data_dir), "member_id", "provider_id", "claim_date"
    )
    quarterly_df = aggregate(
        claims_df.filter("claim_date IS NOT NULL"),
        ["provider_id", "trunc(claim_date, 'quarter') AS quarter"],
        claims="count(*)",
        members=distinct_sketch("member_id"),
    )
    return aggregate(
        quarterly_df.selectExpr("*", "explode(array(quarter, NULL)) AS quarter_start"),
        ["provider_id", "quarter_start"],
        claim_count="sum(claims)",
        member_estimate="least(hll_sketch_estimate(hll_union_agg(members)), sum(claims))",
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per specialty, for comparison with the fixed fraud thresholds."""
    dataset = open_dataset(spark, data_dir)
    claims_df = join_dimension(
        dataset,
        current_claims(dataset, "provider_id", "amount"),
        PROVIDERS,
        "specialty",
    )
    sketches_df = aggregate(
        claims_df, ["specialty"], claim_count="count(*)", amounts=money_sketch("amount")
    )
    quantile_exprs = (
        f"{money_quantile('amounts', percentile / 100)} AS p{percentile}"
        for percentile in (50, 90, 99)
    )
    return sketches_df.selectExpr("specialty", "claim_count", *quantile_exprs)
