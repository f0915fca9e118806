"""Supervised models that train on claims filed before a cutoff date and score the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Dataset, open_dataset
from claimlake.feeds import CLAIMS_BATCH
from claimlake.fraud.verdicts import get_latest_verdicts
from claimlake.functions.clock import date_literal, utc_midnight
from claimlake.functions.codes import primary_code
from claimlake.models.features import (
    IS_ROUND_AMOUNT,
    IS_WEEKEND_FILING,
    REPEATS_PROCEDURE,
    TRAINING_CUTOFF,
    with_list_price,
    with_markup,
    with_peer_means,
    with_repeat_visits,
    with_target_encodings,
)
from claimlake.models.fitting import fit_probability, fit_value
from claimlake.plans.gold import current_claims
from claimlake.sources.scratch import materialize

_ID_COLUMNS = ("claim_id", "member_id", "provider_id")


def fraud_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the fraud probability and verdict, if any, of each claim filed on or after `cutoff`.

    The model trains only on verdicts issued before `cutoff`. Features cover claim pricing and filing
    patterns, provider billing behaviour, and the provider's and member's past verdicts.
    """
    dataset = open_dataset(spark, data_dir)
    cutoff_expr = date_literal(cutoff)
    train_filter = f"claim_date < {cutoff_expr}"
    current = current_claims(
        dataset, *_ID_COLUMNS, "claim_date", "service_date", "amount", "cpt_codes"
    )
    claims = materialize(current.filter("claim_date IS NOT NULL"))
    train_verdicts = get_latest_verdicts(
        dataset.reviews().filter(f"reviewed_at < {utc_midnight(cutoff_expr)}")
    )
    labelled = materialize(
        with_markup(claims, train_filter)
        .join(train_verdicts, "claim_id", "left")
        .selectExpr(
            *claims.columns, "markup", f"if({train_filter}, verdict, NULL) AS is_fraud"
        )
    )

    provider_features = {
        "provider_markup": f"if({train_filter}, markup, NULL)",
        "provider_rounding": f"if({train_filter}, int({IS_ROUND_AMOUNT}), NULL)",
        "provider_weekends": f"if({train_filter}, int({IS_WEEKEND_FILING}), NULL)",
    }
    smoothing = {"provider_id": 5, "member_id": 5}
    features_df = with_target_encodings(labelled, "int(is_fraud)", smoothing)
    features_df = with_peer_means(
        features_df, "provider_id", provider_features, caution=5, among=labelled
    )
    features_df = materialize(with_repeat_visits(features_df, among=labelled))

    features = [
        "markup",
        "greatest(markup, 0)",
        "log1p(amount)",
        "ln(size(cpt_codes))",
        IS_ROUND_AMOUNT,
        IS_WEEKEND_FILING,
        REPEATS_PROCEDURE,
        "billed_again",
        *provider_features,
        *(f"{column}_record" for column in smoothing),
    ]
    probability = fit_probability(features_df, features, "is_fraud")
    scoring_df = features_df.filter(f"NOT {train_filter}").join(
        get_latest_verdicts(dataset.reviews()), "claim_id", "left"
    )
    return scoring_df.selectExpr(
        "feed", "claim_id", f"{probability} AS fraud_probability", "verdict"
    )


def _get_dated_batch_claims(dataset: Dataset) -> DataFrame:
    base_cols = (*_ID_COLUMNS, "claim_date", "amount", "status", "cpt_codes")
    claims = dataset.current(
        CLAIMS_BATCH, *base_cols, "icd10_codes", "claim_type", "submission_channel"
    )
    return materialize(
        claims.filter("claim_date IS NOT NULL").selectExpr(
            *base_cols,
            f"{primary_code('cpt_codes')} AS treatment",
            f"{primary_code('icd10_codes')} AS diagnosis",
            "upper(trim(claim_type)) AS claim_type",
            "upper(trim(submission_channel)) AS channel",
        )
    )


def rejection_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the rejection probability and outcome of each batch claim filed on or after `cutoff`.

    Features are the amount, the procedure count, and historical rejection rates by channel, claim
    type, treatment, diagnosis and provider.
    """
    train_filter = f"claim_date < {date_literal(cutoff)}"
    outcome = (
        "if(status IN ('REJECTED', 'PAID', 'APPROVED'), status = 'REJECTED', NULL)"
    )
    label = f"if({train_filter}, {outcome}, NULL)"
    smoothing = {
        "channel": 20,
        "claim_type": 20,
        "treatment": 20,
        "diagnosis": 50,
        "provider_id": 30,
    }
    claims = _get_dated_batch_claims(open_dataset(spark, data_dir))
    features_df = materialize(with_target_encodings(claims, f"int({label})", smoothing))

    features = [
        "log1p(amount)",
        "ln(size(cpt_codes))",
        *(f"{column}_record" for column in smoothing),
    ]
    return features_df.filter(f"NOT {train_filter}").selectExpr(
        "claim_id",
        f"{fit_probability(features_df, features, label)} AS rejection_probability",
        f"{outcome} AS rejected",
    )


def expected_amount_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the expected and actual amount of each batch claim filed on or after `cutoff`.

    The model adjusts the claim's list price for its type, primary procedure and provider.
    """
    train_filter = f"claim_date < {date_literal(cutoff)}"
    label = f"if({train_filter} AND amount > 0, log1p(amount), NULL)"
    smoothing = {"claim_type": 5, "treatment": 10, "provider_id": 5}
    priced = materialize(
        with_list_price(
            _get_dated_batch_claims(open_dataset(spark, data_dir)), train_filter
        )
    )
    features_df = materialize(
        with_target_encodings(priced, f"{label} - log_price", smoothing)
    )

    features = [
        "log_price",
        "ln(size(cpt_codes))",
        *(f"{column}_record" for column in smoothing),
    ]
    prediction = f"greatest(0D, expm1({fit_value(features_df, features, label)}))"
    return features_df.filter(f"NOT {train_filter}").selectExpr(
        "claim_id", "amount", f"{prediction} AS expected_amount"
    )
