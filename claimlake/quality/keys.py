"""Primary key and referential integrity checks, and reconciliation of the two claim feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Dataset, open_dataset
from claimlake.feeds import (
    CLAIM_FEEDS,
    CLAIMS_BATCH,
    CLAIMS_STREAM,
    DIAGNOSES,
    FEEDS,
    MEMBERS,
    PROVIDERS,
    Feed,
)
from claimlake.feeds.claims import CLAIM_COLUMNS
from claimlake.functions import labels_where
from claimlake.functions.codes import normalise_id
from claimlake.operators import aggregate, union_all
from claimlake.operators.joins import lookup
from claimlake.operators.versions import latest_per_key
from claimlake.plans.gold import current_claims

_DIMENSION_FEEDS = {"member": MEMBERS, "provider": PROVIDERS}
_REFERENCE_COLUMNS = ("reference_kind", "missing_value")


def _known_keys(dataset: Dataset, feeds: dict[str, Feed]) -> DataFrame:
    return union_all(
        dataset.current(feed, feed.key)
        .selectExpr(f"'{kind}'", feed.key)
        .toDF(*_REFERENCE_COLUMNS)
        for kind, feed in feeds.items()
    )


def _reference_expr(kind: str, value: str) -> str:
    return f"struct('{kind}' AS reference_kind, {value} AS missing_value)"


def _dimension_references_expr() -> str:
    return f"array({', '.join(_reference_expr(kind, feed.key) for kind, feed in _DIMENSION_FEEDS.items())})"


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member IDs, provider IDs and diagnosis codes on current claims with no dimension match."""
    dataset = open_dataset(spark, data_dir)
    claims_df = current_claims(
        dataset, "claim_id", "member_id", "provider_id", "icd10_codes"
    )
    code_refs_expr = f"transform(array_distinct(icd10_codes), code -> {_reference_expr('diagnosis', 'code')})"
    refs_df = claims_df.selectExpr(
        "feed",
        "claim_id",
        f"inline({_dimension_references_expr()} || {code_refs_expr})",
    )
    # Anti-join the small diagnosis table first to keep known codes out of the member join's shuffle.
    for feeds in ({"diagnosis": DIAGNOSES}, _DIMENSION_FEEDS):
        refs_df = lookup(
            refs_df, _known_keys(dataset, feeds), *_REFERENCE_COLUMNS, how="left_anti"
        )
    return refs_df


def orphan_id_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphaned member and provider IDs to known IDs that differ only in formatting.

    `matched_id` is null unless there is exactly one candidate.
    """
    dataset = open_dataset(spark, data_dir)
    refs_df = current_claims(dataset, "member_id", "provider_id").selectExpr(
        f"inline({_dimension_references_expr()})"
    )
    known_df = _known_keys(dataset, _DIMENSION_FEEDS)
    normalised_id_expr = f"{normalise_id('missing_value')} AS plain"
    orphans_df = aggregate(refs_df, _REFERENCE_COLUMNS, claim_count="count(*)").join(
        known_df, list(_REFERENCE_COLUMNS), "left_anti"
    )
    candidates_df = aggregate(
        known_df,
        ["reference_kind", normalised_id_expr],
        ids="count(*)",
        id="min(missing_value)",
    )
    return lookup(
        orphans_df.selectExpr("*", normalised_id_expr),
        candidates_df,
        "reference_kind",
        "plain",
    ).selectExpr(
        *_REFERENCE_COLUMNS,
        "claim_count",
        "coalesce(ids, 0) AS candidate_count",
        "if(ids = 1, id, NULL) AS matched_id",
    )


def duplicate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys and duplicates in each raw feed, including invalid rows."""
    dataset = open_dataset(spark, data_dir)

    def profile_feed(feed: Feed) -> DataFrame:
        df = dataset.conformed(feed)
        if feed is PROVIDERS:
            df = df.filter(
                "coalesce(specialty_pos, 0) = 0 AND coalesce(location_pos, 0) = 0"
            )
        return aggregate(df, [f"{feed.key} AS key"], copies="count(*)").selectExpr(
            f"'{feed.name}' AS feed",
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(copies) FILTER (WHERE key IS NULL), 0) AS null_key_rows",
            "count(key) AS distinct_keys",
            "count(key) FILTER (WHERE copies > 1) AS repeated_keys",
            "coalesce(sum(copies - 1) FILTER (WHERE key IS NOT NULL), 0) AS surplus_rows",
            "coalesce(max(copies) FILTER (WHERE key IS NOT NULL), 0) AS max_rows_per_key",
        )

    return union_all(profile_feed(feed) for feed in FEEDS)


def cross_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims present in both feeds (double-counted in gold) and the columns that differ."""
    dataset = open_dataset(spark, data_dir)
    compared_columns = [
        name for name in CLAIM_COLUMNS if name not in ("claim_id", "service_date")
    ]

    def read_claims(feed: Feed, alias: str) -> DataFrame:
        claims_df = dataset.current(feed, "claim_id", *compared_columns, feed.version)
        return claims_df.selectExpr(
            "claim_id", feed.version, f"({', '.join(compared_columns)}) AS {alias}"
        )

    diff_expr = labels_where(
        {name: f"NOT filed.{name} <=> sent.{name}" for name in compared_columns}
    )
    joined_df = read_claims(CLAIMS_BATCH, "filed").join(
        read_claims(CLAIMS_STREAM, "sent"), "claim_id"
    )
    return joined_df.selectExpr(
        "claim_id",
        f"{diff_expr} AS differing_columns",
        "filed.amount AS batch_amount",
        "sent.amount AS stream_amount",
        f"""CASE
            WHEN ingest_timestamp > event_timestamp THEN '{CLAIMS_BATCH.name}'
            WHEN ingest_timestamp < event_timestamp THEN '{CLAIMS_STREAM.name}'
        END AS newer_feed""",
    )


def claims_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims across both feeds to avoid double counting in totals.

    The latest version is kept, and ties go to the batch feed.
    """
    dataset = open_dataset(spark, data_dir)
    columns = ("claim_id", "member_id", "provider_id", "claim_date", "amount", "status")
    claims_df = union_all(
        dataset.current(feed, *columns, feed.version).selectExpr(
            *columns, f"'{feed.name}' AS feed", f"{feed.version} AS version_time"
        )
        for feed in CLAIM_FEEDS
    )
    return latest_per_key(
        claims_df, ["claim_id"], ["version_time DESC NULLS LAST", "feed"]
    )
