"""Billing anomaly reports: duplicate claims, high-risk providers, amount outliers and spikes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import open_dataset
from claimlake.feeds import CLAIMS_BATCH, PROVIDERS
from claimlake.functions import MONEY_TOTAL_TYPE, money_sum
from claimlake.functions.clock import month_number
from claimlake.functions.codes import code_set, primary_code
from claimlake.functions.risk import IS_HIGH_RISK
from claimlake.operators import aggregate
from claimlake.operators.joins import lookup
from claimlake.operators.ordering import top_n_per_group
from claimlake.operators.quantiles import exact_quantiles
from claimlake.plans.gold import current_claims, filter_known_references
from claimlake.sources.scratch import materialize


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch claims that rebill an earlier claim's service under a different claim id.

    A service is identified by member, provider, service date and procedure set. Each claim is
    compared only with the first claim for its service, regardless of the number of duplicates.
    """
    visit_keys = ("member_id", "provider_id", "service_date")
    claim_columns = ("claim_id", *visit_keys, "claim_date", "amount")
    claims = materialize(
        open_dataset(spark, data_dir)
        .current(CLAIMS_BATCH, *claim_columns, "cpt_codes")
        .filter("service_date IS NOT NULL")
        .selectExpr(
            *claim_columns, f"array_join({code_set('cpt_codes')}, ';') AS procedures"
        )
    ).filter("procedures != ''")
    services = aggregate(
        claims,
        [*visit_keys, "procedures"],
        bills="count(*)",
        original="min(struct(claim_date IS NULL, claim_date, claim_id))",
    )
    duplicates = lookup(
        claims, services.filter("bills > 1"), *visit_keys, "procedures", how="inner"
    )
    return duplicates.filter("claim_id != original.claim_id").selectExpr(
        "claim_id",
        "original.claim_id AS original_claim_id",
        *visit_keys,
        "amount",
        "datediff(claim_date, original.claim_date) AS days_after",
    )


def provider_risk_ranking(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top providers by high-risk amount per specialty, with the specialty's baseline share."""
    dataset = open_dataset(spark, data_dir)
    provider_totals = aggregate(
        current_claims(dataset, "provider_id", "amount", "status"),
        ["provider_id"],
        claim_count="count(*)",
        high_risk_count=f"count_if({IS_HIGH_RISK})",
        high_risk_amount=money_sum("amount", where=IS_HIGH_RISK),
    )
    specialties = dataset.current(PROVIDERS, "provider_id", "specialty")
    providers = materialize(provider_totals.join(specialties, "provider_id"))
    baselines = aggregate(
        providers,
        ["specialty"],
        specialty_share="sum(high_risk_count) / sum(claim_count)",
    )
    high_risk_providers = providers.filter("high_risk_count > 0")
    order = ["high_risk_amount DESC", "provider_id"]
    ranked = top_n_per_group(
        high_risk_providers, ["specialty"], order, top, "risk_rank"
    )
    return ranked.join(baselines, "specialty").selectExpr(
        "specialty",
        "risk_rank",
        *provider_totals.columns,
        "high_risk_count / claim_count AS high_risk_share",
        "specialty_share",
    )


def claim_amount_outliers(
    spark: SparkSession, data_dir: str, min_peers: int = 20
) -> DataFrame:
    """Find claims whose amount exceeds Q3 + 3 * IQR for their primary procedure."""
    id_columns = ("claim_id", "provider_id")
    claims = materialize(
        current_claims(
            open_dataset(spark, data_dir), *id_columns, "amount", "cpt_codes"
        ).selectExpr(
            "feed",
            *id_columns,
            f"{primary_code('cpt_codes')} AS procedure_code",
            "amount",
        )
    ).filter("procedure_code IS NOT NULL")
    quartiles = exact_quantiles(
        claims,
        "procedure_code",
        "amount",
        lower_quartile=Fraction(1, 4),
        upper_quartile=Fraction(3, 4),
    ).withColumnRenamed("row_count", "peer_count")
    baselines = materialize(quartiles.filter(f"peer_count >= {min_peers}"))
    claims_with_quartiles = lookup(claims, baselines, "procedure_code", how="inner")
    return claims_with_quartiles.filter(
        "amount > upper_quartile + 3 * (upper_quartile - lower_quartile)"
    )


def provider_billing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a provider billed more than in the previous three months combined."""
    dataset = open_dataset(spark, data_dir)
    monthly_totals = aggregate(
        current_claims(dataset, "provider_id", "claim_date", "amount").filter(
            "claim_date IS NOT NULL"
        ),
        ["provider_id", "trunc(claim_date, 'month') AS month_start"],
        claim_count="count(*)",
        total_amount=money_sum("amount"),
    )
    prior_amount_expr = f"""sum(total_amount) OVER (
        PARTITION BY provider_id ORDER BY {month_number("month_start")}
        RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING
    )"""
    spikes = (
        monthly_totals.selectExpr(
            "*", f"CAST({prior_amount_expr} AS {MONEY_TOTAL_TYPE}) AS prior_amount"
        )
        .filter("prior_amount > 0 AND total_amount > prior_amount")
        .selectExpr(
            "*", "double(total_amount) / (double(prior_amount) / 3) AS spike_ratio"
        )
    )
    return filter_known_references(dataset, spikes, PROVIDERS)
