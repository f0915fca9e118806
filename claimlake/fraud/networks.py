"""Provider graph analysis based on business details, shared patients and patient flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Dataset, open_dataset
from claimlake.feeds import MEMBERS, PROVIDERS
from claimlake.fraud.verdicts import get_latest_verdicts
from claimlake.operators import aggregate
from claimlake.operators.graphs import (
    add_reverse_edges,
    connected_components,
    build_shared_value_edges,
    find_nearest_origins,
    page_rank,
)
from claimlake.operators.joins import lookup
from claimlake.operators.ordering import with_adjacent_rows
from claimlake.operators.similarity import find_overlapping_sets
from claimlake.plans.gold import current_claims, filter_known_references
from claimlake.sources.scratch import materialize

MIN_SHARED_MEMBERS = 3


def provider_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into networks by connected components over shared tax ids and addresses.

    Uses every valid directory entry, including historical versions.
    """
    address_sql = ", ".join(
        f"lower(trim({column}))" for column in ("address", "city", "state")
    )
    details = materialize(
        open_dataset(spark, data_dir)
        .valid(PROVIDERS)
        .selectExpr(
            "provider_id", f"explode(array(array(tin), array({address_sql}))) AS detail"
        )
        .filter("detail[0] IS NOT NULL")
        .distinct()
    )
    edges = build_shared_value_edges(details, "provider_id", ["detail"])
    providers = details.selectExpr("provider_id").distinct()
    components = connected_components(providers, edges, "provider_id", "network_id")
    return lookup(
        components,
        aggregate(components, ["network_id"], network_size="count(*)"),
        "network_id",
    )


def _get_known_visits(dataset: Dataset, claims: DataFrame) -> DataFrame:
    visits = claims.selectExpr("provider_id", "member_id").distinct()
    return filter_known_references(dataset, visits, MEMBERS, PROVIDERS)


def count_shared_patients(patients: DataFrame, min_shared: int) -> DataFrame:
    """Return provider pairs with at least `min_shared` members in common, and their Jaccard overlap.

    `patients` must be unique on `provider_id` and `member_id`.
    """
    patients = materialize(patients)
    patient_counts = aggregate(patients, ["provider_id"], patients="count(*)")
    pairs = find_overlapping_sets(patients, "provider_id", "member_id", min_shared)
    for side in "ab":
        pairs = lookup(
            pairs,
            patient_counts.toDF(f"owner_{side}", f"patients_{side}"),
            f"owner_{side}",
        )
    return pairs.selectExpr(
        "owner_a AS provider_id_a",
        "owner_b AS provider_id_b",
        "shared AS shared_members",
        "shared / (patients_a + patients_b - shared) AS overlap",
    )


def provider_shared_members(
    spark: SparkSession, data_dir: str, min_shared: int = MIN_SHARED_MEMBERS
) -> DataFrame:
    """Find provider pairs that share at least `min_shared` patients, a possible sign of collusion."""
    dataset = open_dataset(spark, data_dir)
    claims = current_claims(dataset, "member_id", "provider_id")
    return count_shared_patients(_get_known_visits(dataset, claims), min_shared)


def build_overlap_edges(patients: DataFrame, min_overlap: float) -> DataFrame:
    """Build bidirectional edges between providers that share patients, with the overlap as `weight`."""
    pairs = count_shared_patients(patients, MIN_SHARED_MEMBERS).filter(
        f"overlap >= {min_overlap}D"
    )
    edges = pairs.selectExpr(
        "provider_id_a AS source", "provider_id_b AS target", "overlap AS weight"
    )
    return materialize(add_reverse_edges(edges))


def fraud_proximity(
    spark: SparkSession, data_dir: str, max_hops: int = 4, min_overlap: float = 0.1
) -> DataFrame:
    """Find providers within `max_hops` shared-patient edges of a provider with confirmed fraud.

    Fraud is confirmed when at least two, and at least half, of a provider's verdicts are fraud.
    """
    dataset = open_dataset(spark, data_dir)
    claims = materialize(
        current_claims(dataset, "claim_id", "member_id", "provider_id")
    )
    reviewed_claims = claims.join(get_latest_verdicts(dataset.reviews()), "claim_id")
    verdict_counts = aggregate(
        reviewed_claims.selectExpr("claim_id", "provider_id", "verdict").distinct(),
        ["provider_id"],
        guilty="count_if(verdict)",
        judged="count(*)",
    )
    confirmed = filter_known_references(
        dataset,
        verdict_counts.filter("guilty >= 2 AND guilty * 2 >= judged"),
        PROVIDERS,
    )
    origins = materialize(confirmed.selectExpr("provider_id AS node"))
    edges = build_overlap_edges(_get_known_visits(dataset, claims), min_overlap)
    return find_nearest_origins(edges, origins, max_hops).toDF(
        "provider_id", "hops", "nearest_source"
    )


def provider_referral_rank(
    spark: SparkSession, data_dir: str, max_days: int = 30, iterations: int = 20
) -> DataFrame:
    """Rank providers by PageRank over patient flow.

    An edge's weight counts members' consecutive visits to two different providers within `max_days`.
    """
    dataset = open_dataset(spark, data_dir)
    order_by = ("claim_date", "claim_id", "provider_id")
    claims = (
        current_claims(dataset, "member_id", *order_by)
        .filter("claim_date IS NOT NULL")
        .drop("feed")
    )
    visits = materialize(filter_known_references(dataset, claims, MEMBERS, PROVIDERS))
    transitions = with_adjacent_rows(visits, ["member_id"], order_by).filter(
        f"""following.provider_id != provider_id
            AND datediff(following.claim_date, claim_date) <= {max_days}"""
    )
    edge_keys = ["provider_id AS source", "following.provider_id AS target"]
    edges = materialize(aggregate(transitions, edge_keys, weight="count(*)"))

    providers = materialize(visits.selectExpr("provider_id AS node").distinct())
    ranks = page_rank(providers, edges, iterations, damping=0.85)
    incoming_weights = aggregate(edges, ["target AS node"], weight="sum(weight)")
    return ranks.join(incoming_weights, "node", "left").selectExpr(
        "node AS provider_id",
        "coalesce(weight, 0) AS incoming_weight",
        "rank AS flow_rank",
    )
