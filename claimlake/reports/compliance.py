"""Reports for regulators, auditors and the privacy office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Dataset, open_dataset
from claimlake.feeds import MEMBERS, PROVIDERS
from claimlake.functions import labels_where, money_sum
from claimlake.functions.risk import FRAUD_FLAG
from claimlake.operators import aggregate
from claimlake.operators.joins import lookup
from claimlake.operators.sampling import stratified_sample
from claimlake.plans.gold import current_claims, join_dimension
from claimlake.sources.folders import Folder
from claimlake.sources.scratch import materialize, create_scratch_path
from claimlake.sources.tables import StoredTable

_BREAKDOWNS = """stack(4,
    'region_plan', region, plan,
    'region', region, NULL,
    'plan', NULL, plan,
    'all', NULL, NULL
) AS (breakdown, member_region, plan_type)"""


def _quarterly_figures(dataset: Dataset) -> DataFrame:
    """Compute quarterly totals. Each member has one region and plan, so member counts are additive."""
    member_totals_df = aggregate(
        current_claims(dataset, "member_id", "claim_date", "amount", "status"),
        ["member_id", "trunc(claim_date, 'quarter') AS quarter_start"],
        claim_count="count(*)",
        rejected_count="count_if(status = 'REJECTED')",
        total_amount="sum(amount)",
        paid_amount="sum(amount) FILTER (WHERE status = 'PAID')",
    )
    enriched_df = join_dimension(
        dataset, member_totals_df, MEMBERS, "region", "plan_type"
    )
    measures = {
        **{
            name: f"sum({name})"
            for name in ("claim_count", "rejected_count", "member_count")
        },
        **{name: money_sum(name) for name in ("total_amount", "paid_amount")},
    }
    region_plan_df = aggregate(
        enriched_df.selectExpr("*", "int(member_id IS NOT NULL) AS member_count"),
        ["quarter_start", "region", "plan_type AS plan"],
        **measures,
    )
    group_keys = ["quarter_start", "breakdown", "member_region", "plan_type"]
    return aggregate(
        region_plan_df.selectExpr("*", _BREAKDOWNS), group_keys, **measures
    )


def regulatory_report(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Write and return quarterly claim counts, claimant counts and amounts by region and plan.

    The report includes subtotals, contains no personal data and is partitioned by quarter. A rerun
    replaces only the quarters present in the input. Output defaults to a scratch directory.
    """
    totals_df = materialize(_quarterly_figures(open_dataset(spark, data_dir)))
    folder = Folder(spark, report_dir or create_scratch_path(spark, "report"))
    report = StoredTable(folder, dict(totals_df.dtypes))
    quarters_df = totals_df.selectExpr("quarter_start")
    unchanged_df = lookup(
        report.read(), quarters_df, "quarter_start", how="left_anti", null_safe=True
    )
    report.replace(
        totals_df.unionByName(unchanged_df), folder_by={"quarter": "quarter_start"}
    )
    return report.read()


def claim_eligibility_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims for services before coverage began, or with an inactive member or provider."""
    dataset = open_dataset(spark, data_dir)
    id_columns = ("claim_id", "member_id", "provider_id")
    claims_df = current_claims(
        dataset, *id_columns, "claim_date", "service_date", "amount", "status"
    ).selectExpr(
        "feed",
        *id_columns,
        "coalesce(service_date, claim_date) AS care_date",
        "amount",
        "status",
    )
    members_df = dataset.current(MEMBERS, "member_id", "effective_date", "is_active")
    providers_df = dataset.current(PROVIDERS, "provider_id", "is_active").toDF(
        "provider_id", "practises"
    )
    reasons_expr = labels_where(
        {
            "BEFORE_COVER": "care_date < effective_date",
            "MEMBER_INACTIVE": "NOT is_active",
            "PROVIDER_INACTIVE": "NOT practises",
        }
    )
    enriched_df = lookup(
        lookup(claims_df, members_df, "member_id"), providers_df, "provider_id"
    )
    return enriched_df.selectExpr(
        *claims_df.columns, f"{reasons_expr} AS reasons"
    ).filter("size(reasons) > 0")


def masked_member_exposure(
    spark: SparkSession, data_dir: str, safe_size: int = 5
) -> DataFrame:
    """Measure the k-anonymity of masked members on birth year, gender and plan, per region."""
    quasi_identifiers = ("gender", "region", "plan_type")
    members_df = open_dataset(spark, data_dir).current(
        MEMBERS, "dob", *quasi_identifiers
    )
    return aggregate(
        aggregate(members_df, ["year(dob)", *quasi_identifiers], size="count(*)"),
        ["region"],
        member_count="sum(size)",
        group_count="count(*)",
        smallest_group="min(size)",
        unique_members="count_if(size = 1)",
        exposed_members=f"sum(if(size < {safe_size}, size, 0))",
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible stratified sample per feed: 10% of high-risk and 1% of normal claims."""
    claims_df = current_claims(
        open_dataset(spark, data_dir), "claim_id", "claim_date", "amount", "status"
    )
    flagged_df = materialize(
        claims_df.selectExpr(
            "feed", "claim_id", f"{FRAUD_FLAG} AS fraud_flag", "claim_date", "amount"
        )
    )
    sample_size_expr = (
        "(stratum_size - 1) div if(fraud_flag = 'HIGH_RISK', 10, 100) + 1"
    )
    return stratified_sample(
        flagged_df, ["feed", "fraud_flag"], "claim_id", sample_size_expr, seed
    )
