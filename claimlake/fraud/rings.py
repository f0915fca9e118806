"""Community detection over providers and members to rank potential fraud rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import open_dataset
from claimlake.feeds import MEMBERS, PROVIDERS
from claimlake.fraud.networks import build_overlap_edges
from claimlake.functions import money_sum
from claimlake.models.features import IS_ROUND_AMOUNT, with_markup
from claimlake.operators import aggregate
from claimlake.operators.graphs import propagate_labels
from claimlake.operators.joins import lookup
from claimlake.operators.ordering import with_global_row_number
from claimlake.operators.versions import latest_per_key
from claimlake.plans.gold import current_claims, filter_known_references
from claimlake.sources.scratch import materialize

_IS_SUSPECT = f"markup > ln(3) OR {IS_ROUND_AMOUNT}"

# Pseudo-count of clean claims added to each community, so a few suspect claims cannot rank it first.
_SMOOTHING_CLAIMS = 50


def _rank_communities(claims: DataFrame, memberships: DataFrame) -> DataFrame:
    """Score and rank communities from claims labelled with their provider's `community_id`."""
    visits = lookup(claims, memberships.toDF("member_id", "home"), "member_id")
    provider_stats = aggregate(
        visits,
        ["provider_id", "community_id"],
        claims="count(*)",
        inside="count_if(home = community_id)",
        suspect="count_if(is_suspect)",
        amount="sum(amount)",
    )
    community_stats = aggregate(
        provider_stats,
        ["community_id"],
        provider_count="count(*)",
        claim_count="sum(claims)",
        total_amount=money_sum("amount"),
        cohesion="sum(inside) / sum(claims)",
        suspect_share=f"sum(suspect) / (sum(claims) + {_SMOOTHING_CLAIMS})",
    ).join(
        aggregate(memberships, ["community_id"], member_count="count(*)"),
        "community_id",
        "left",
    )
    score = "cohesion * suspect_share * (1 - 1 / provider_count)"
    scored = materialize(
        community_stats.fillna({"member_count": 0}).selectExpr(
            "*", f"{score} AS ring_score"
        )
    )
    return with_global_row_number(scored, ["-ring_score", "community_id"], "ring_rank")


def fraud_ring_communities(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.05
) -> DataFrame:
    """Assign each known provider and member with claims to a community, and rank the communities.

    Providers are clustered by label propagation over shared patients. Each member is assigned to
    the community in which they see the most providers. `ring_score` is high when several providers
    mostly bill for the community's own members (`cohesion`) and many of their claims are for a
    round amount or over three times the usual price (`suspect_share`). Reviews are not used.
    """
    dataset = open_dataset(spark, data_dir)
    all_claims = current_claims(
        dataset, "claim_id", "member_id", "provider_id", "amount", "cpt_codes"
    )
    known_claims = materialize(
        filter_known_references(dataset, all_claims, MEMBERS, PROVIDERS)
    )
    patients = known_claims.selectExpr("provider_id", "member_id").distinct()
    labels = propagate_labels(build_overlap_edges(patients, min_overlap))
    claims = materialize(
        lookup(
            with_markup(known_claims),
            labels.toDF("provider_id", "label"),
            "provider_id",
        ).selectExpr(
            "member_id",
            "provider_id",
            "coalesce(label, provider_id) AS community_id",
            "amount",
            f"{_IS_SUSPECT} AS is_suspect",
        )
    )
    candidates = aggregate(
        claims,
        ["member_id", "community_id"],
        seen="count(DISTINCT provider_id)",
        claims="count(*)",
    )
    best_matches = latest_per_key(
        candidates, ["member_id"], ["seen DESC", "claims DESC", "community_id"]
    )
    memberships = materialize(best_matches.selectExpr("member_id", "community_id"))

    providers = claims.selectExpr(
        "'provider' AS party_kind", "provider_id AS party_id", "community_id"
    )
    parties = providers.distinct().union(memberships.selectExpr("'member'", "*"))
    return lookup(parties, _rank_communities(claims, memberships), "community_id")
