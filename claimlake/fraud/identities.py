"""Entity resolution for people enrolled under more than one member id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Dataset, open_dataset
from claimlake.feeds import MEMBERS
from claimlake.functions import money_sum
from claimlake.operators import aggregate, union_all
from claimlake.operators.graphs import connected_components, build_shared_value_edges
from claimlake.operators.joins import lookup, many_to_many_join
from claimlake.operators.similarity import find_pairs_within_two_edits
from claimlake.plans.gold import current_claims
from claimlake.sources.scratch import materialize


def _load_members(dataset: Dataset) -> DataFrame:
    members = dataset.current(MEMBERS, "member_id", "dob", "name", "email")
    return materialize(
        members.selectExpr("member_id", "dob", "lower(name) AS name", "email")
    )


def _alias_members(members: DataFrame, side: str) -> DataFrame:
    """Alias members as one side of a name pair, suffixing all columns but `dob` with `_a` or `_b`."""
    aliases = (
        f"{name} AS {name}_{side}"
        for name in members.columns
        if name not in ("dob", "name")
    )
    return members.selectExpr("dob", f"name AS text_{side}", *aliases)


def _join_members(name_pairs: DataFrame, members: DataFrame, side: str) -> DataFrame:
    return lookup(
        name_pairs, _alias_members(members, side), "dob", f"text_{side}", how="inner"
    )


def member_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all member pairs with the same birth date and names within an edit distance of two."""
    named_members = _load_members(open_dataset(spark, data_dir)).filter("name != ''")
    exact_matches = aggregate(
        named_members, ["dob", "name"], bearers="count(*)"
    ).filter("bearers > 1")
    name_pairs = find_pairs_within_two_edits(named_members, "dob", "name").unionByName(
        exact_matches.selectExpr(
            "dob", "name AS text_a", "name AS text_b", "0 AS distance"
        )
    )
    left_side = materialize(_join_members(name_pairs, named_members, "a"))
    pairs = many_to_many_join(
        left_side, _alias_members(named_members, "b"), "dob", "text_b"
    )
    return pairs.filter("distance > 0 OR member_id_a < member_id_b").selectExpr(
        "least(member_id_a, member_id_b) AS member_id_a",
        "greatest(member_id_a, member_id_b) AS member_id_b",
        "distance AS name_distance",
        "coalesce(email_a = email_b, false) AS same_email",
    )


def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve member ids to persons and total each person's claims across all their ids.

    A person is a connected component of ids linked by a shared email, or by near-identical names
    with the same birth date. Exact matches share one representative to avoid enumerating all pairs.
    """
    dataset = open_dataset(spark, data_dir)
    members = _load_members(dataset)
    named_members = members.filter("name != ''")
    representatives = aggregate(
        named_members, ["dob", "name"], member_id="min(member_id)"
    )
    fuzzy_matches = find_pairs_within_two_edits(named_members, "dob", "name")
    for side in "ab":
        fuzzy_matches = _join_members(fuzzy_matches, representatives, side)
    edges = union_all(
        [
            fuzzy_matches.selectExpr("member_id_a AS source", "member_id_b AS target"),
            build_shared_value_edges(named_members, "member_id", ["dob", "name"]),
            build_shared_value_edges(members, "member_id", ["email"]),
        ]
    )
    components = connected_components(members, edges, "member_id", "person_id")

    claims = current_claims(dataset, "member_id", "amount")
    member_totals = aggregate(
        claims, ["member_id"], claims="count(*)", amount="sum(amount)"
    )
    person_totals = aggregate(
        components.join(member_totals, "member_id", "left"),
        ["person_id"],
        id_count="count(*)",
        person_claims="coalesce(sum(claims), 0)",
        person_amount=money_sum("amount"),
    )
    return lookup(components, person_totals, "person_id")
