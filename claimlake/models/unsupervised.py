"""Unsupervised models for claim anomaly detection and provider segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.datasets import open_dataset
from claimlake.feeds import CLAIMS_BATCH, PROVIDERS
from claimlake.models.features import (
    IS_ROUND_AMOUNT,
    IS_WEEKEND_FILING,
    with_markup,
    with_repeat_visits,
    with_target_encodings,
)
from claimlake.operators import aggregate
from claimlake.operators.ordering import with_global_row_number
from claimlake.plans.gold import current_claims, filter_known_references
from claimlake.sources.scratch import materialize

_SEED = 1


def _standardise(df: DataFrame, features: list[str]) -> list[str]:
    """Return a SQL expression for each feature's z-score over `df`, or 0 if the feature is constant."""
    stats = df.selectExpr(*(f"(avg({x}), stddev_pop({x}))" for x in features)).first()
    return [
        f"({feature} - {mean!r}D) / {stddev!r}D" if (stddev or 0) > 1e-12 else "0D"
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score and rank for every batch claim, without using reviews.

    The score is a weighted sum of z-scores over all claims, so rare signals contribute more. The
    features are markup relative to similar claims, procedure count, round amount, duplicate
    billing, weekend filing and the provider's average markup.
    """
    id_cols = ("claim_id", "member_id", "provider_id")
    base_cols = (*id_cols, "claim_date", "service_date", "amount", "cpt_codes")
    current = open_dataset(spark, data_dir).current(
        CLAIMS_BATCH, *base_cols, "claim_type"
    )
    claims = materialize(
        current.selectExpr(*base_cols, "upper(trim(claim_type)) AS claim_type")
    )
    priced = materialize(with_markup(claims))
    encoded = with_target_encodings(
        priced, "markup", {"claim_type": 5, "provider_id": 5}
    )
    features_df = materialize(with_repeat_visits(encoded, among=priced))

    feature_weights = {
        "markup - claim_type_record": 1.0,
        "provider_id_record": 0.5,
        "ln(size(cpt_codes))": 0.5,
        f"double({IS_ROUND_AMOUNT})": 0.5,
        "double(billed_again)": 0.25,
        f"double({IS_WEEKEND_FILING})": 0.25,
    }
    z_scores = _standardise(features_df, list(feature_weights))
    score = " + ".join(
        f"{w}D * {z}" for w, z in zip(feature_weights.values(), z_scores, strict=True)
    )
    scored = features_df.selectExpr(
        "claim_id", "amount", f"round({score}, 6) AS anomaly_score"
    )
    return with_global_row_number(
        scored, ["-anomaly_score", "claim_id"], "anomaly_rank"
    )


def provider_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, min_claims: int = 5
) -> DataFrame:
    """Segment providers with k-means on claim volume, average amount, rejection rate and patient mix."""
    dataset = open_dataset(spark, data_dir)
    stats = aggregate(
        current_claims(dataset, "member_id", "provider_id", "amount", "status"),
        ["provider_id"],
        claim_count="count(*)",
        avg_amount="double(sum(amount)) / count(*)",
        rejected_share="count_if(status = 'REJECTED') / count(*)",
        member_share="count(DISTINCT member_id) / count(*)",
    )
    providers = materialize(
        filter_known_references(
            dataset, stats.filter(f"claim_count >= {min_claims}"), PROVIDERS
        )
    )
    if providers.isEmpty():
        return providers.selectExpr("*", "0 AS segment")

    features = [
        "ln(claim_count)",
        "log1p(avg_amount)",
        "rejected_share",
        "member_share",
    ]
    feature_array = F.expr(f"array({', '.join(_standardise(providers, features))})")
    features_df = providers.withColumn("features", array_to_vector(feature_array))
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    estimator = KMeans(
        k=segments,
        predictionCol="segment",
        seed=_SEED,
        maxIter=50,
        tol=0.01,
        solver="row",
    )
    return estimator.fit(features_df).transform(features_df).drop("features")
