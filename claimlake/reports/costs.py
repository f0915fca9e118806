"""Cost reports by service month, diagnosis and member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Dataset, open_dataset
from claimlake.feeds import CLAIMS_BATCH, DIAGNOSES, MEMBERS
from claimlake.functions import MONEY_TOTAL_TYPE, money_sum
from claimlake.functions.clock import month_number
from claimlake.functions.codes import primary_code
from claimlake.history.members import cover_periods
from claimlake.operators import aggregate
from claimlake.operators.joins import lookup
from claimlake.operators.ordering import top_n_per_group
from claimlake.plans.gold import current_claims, filter_known_references, join_dimension
from claimlake.sources.scratch import materialize


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative batch claim costs by service month and filing lag in months."""
    claims_df = open_dataset(spark, data_dir).current(
        CLAIMS_BATCH, "claim_date", "service_date", "amount"
    )
    lag_totals_df = aggregate(
        claims_df.filter("claim_date IS NOT NULL AND service_date IS NOT NULL"),
        [
            "trunc(service_date, 'month') AS service_month",
            f"{month_number('claim_date')} - {month_number('service_date')} AS lag_months",
        ],
        claim_count="count(*)",
        total_amount=money_sum("amount"),
    )
    running_total_expr = (
        "sum(total_amount) OVER (PARTITION BY service_month ORDER BY lag_months)"
    )
    month_total_expr = "sum(total_amount) OVER (PARTITION BY service_month)"
    return lag_totals_df.selectExpr(
        "*",
        f"CAST({running_total_expr} AS {MONEY_TOTAL_TYPE}) AS cumulative_amount",
        f"try_divide(double({running_total_expr}), double({month_total_expr})) AS filed_share",
    )


def top_diagnoses_by_region(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top primary diagnoses by cost per member region. Unknown members have a null region."""
    dataset = open_dataset(spark, data_dir)
    claims_df = current_claims(
        dataset, "member_id", "amount", "icd10_codes"
    ).selectExpr("member_id", "amount", f"upper({primary_code('icd10_codes')}) AS code")
    costs_df = aggregate(
        join_dimension(
            dataset, claims_df.filter("code IS NOT NULL"), MEMBERS, "region"
        ),
        ["region AS member_region", "code"],
        claim_count="count(*)",
        total_amount=money_sum("amount"),
    )
    ranked_df = top_n_per_group(
        costs_df, ["member_region"], ["total_amount DESC", "code"], top, "cost_rank"
    )
    return ranked_df.join(
        dataset.current(DIAGNOSES, "code", "description"), "code", "left"
    ).selectExpr(
        "member_region",
        "cost_rank",
        "code",
        "description",
        "claim_count",
        "total_amount",
    )


def _accepted_claims(dataset: Dataset) -> DataFrame:
    claims_df = current_claims(dataset, "member_id", "claim_date", "amount", "status")
    return claims_df.filter("status IN ('PAID', 'APPROVED') AND claim_date IS NOT NULL")


def high_cost_members(
    spark: SparkSession, data_dir: str, threshold: int = 20_000
) -> DataFrame:
    """Return members whose accepted claims exceed an annual threshold, with the date it was crossed.

    The running total uses daily sums, so each window partition has at most 366 rows.
    """
    dataset = open_dataset(spark, data_dir)
    daily_df = aggregate(
        _accepted_claims(dataset),
        ["member_id", "year(claim_date) AS claim_year", "claim_date"],
        claims="count(*)",
        amount="sum(amount)",
    )
    running_total_expr = (
        "sum(amount) OVER (PARTITION BY member_id, claim_year ORDER BY claim_date)"
    )
    threshold_filter = f"FILTER (WHERE running > {threshold})"
    annual_df = aggregate(
        daily_df.selectExpr("*", f"{running_total_expr} AS running"),
        ["member_id", "claim_year"],
        claim_count="sum(claims)",
        total_amount=money_sum("amount"),
        crossed_on=f"min(claim_date) {threshold_filter}",
        amount_at_crossing=f"CAST(min(running) {threshold_filter} AS {MONEY_TOTAL_TYPE})",
    )
    return filter_known_references(
        dataset, annual_df.filter("crossed_on IS NOT NULL"), MEMBERS
    )


def cost_per_member_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per member per month (PMPM) cost of accepted claims, by plan and filing month.

    Member months are prorated by days covered and include members without claims. Each claim is
    attributed to the plan covering its member on the claim date, or excluded if there is none.
    Only months with covered claims are returned.

    Coverage periods are exploded by month only to sum member months. Claims join the unexploded periods, whose
    count per member is calendar-bounded. A sort-merge join is forced because compression skews size estimates.
    """
    periods_df = materialize(cover_periods(spark, data_dir))
    months_df = (
        aggregate(
            periods_df, ["plan_type", "first_day", "last_day"], members="count(*)"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, {month_number('last_day')} - {month_number('first_day')})) AS elapsed",
        )
        .selectExpr(
            "*", "add_months(trunc(first_day, 'month'), elapsed) AS month_start"
        )
    )
    covered_days_expr = "datediff(least(last_day, last_day(month_start)), greatest(first_day, month_start)) + 1"
    group_keys = ["plan_type", "month_start"]
    member_months_df = aggregate(
        months_df,
        group_keys,
        member_months=f"sum(members * ({covered_days_expr})) / day(last_day(month_start))",
    )
    daily_df = aggregate(
        _accepted_claims(open_dataset(spark, data_dir)),
        ["member_id", "claim_date", "trunc(claim_date, 'month') AS month_start"],
        claims="count(*)",
        amount="sum(amount)",
    )
    covered_df = lookup(
        daily_df, periods_df.hint("merge"), "member_id", how="inner"
    ).filter("claim_date BETWEEN first_day AND last_day")
    costs_df = aggregate(
        covered_df,
        group_keys,
        claim_count="sum(claims)",
        total_amount=money_sum("amount"),
    )
    return lookup(costs_df, member_months_df, *group_keys, null_safe=True).selectExpr(
        "*", "double(total_amount) / member_months AS cost_per_member"
    )
