"""Point-in-time snapshots and version history of claims."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Dataset, open_dataset
from claimlake.feeds import CLAIM_FEEDS, CLAIMS_BATCH, Feed
from claimlake.functions import money_sum
from claimlake.functions.clock import hours_between, time_bucket
from claimlake.operators import aggregate, union_all
from claimlake.operators.ordering import with_adjacent_rows

AUDIT_TIMESTAMPS = (datetime(2024, 4, 1), datetime(2024, 7, 1), datetime(2024, 10, 1))

_TRACKED_COLUMNS = ("provider_id", "amount", "status")


def claims_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = AUDIT_TIMESTAMPS
) -> DataFrame:
    """Rebuild silver batch claims as of each timestamp, from the deliveries and corrections up to then."""
    valid_claims = open_dataset(spark, data_dir).valid_at(CLAIMS_BATCH, moments)
    id_columns = ("claim_id", "member_id", "provider_id")
    columns = (
        "as_of",
        *id_columns,
        "claim_date",
        "amount",
        "status",
        "ingest_timestamp",
        "source_file",
    )
    return CLAIMS_BATCH.winners(valid_claims, columns, within=["as_of"])


def _get_claim_versions(dataset: Dataset) -> DataFrame:
    """Return every timestamped claim version per feed, with its position and the next version."""

    def get_feed_versions(feed: Feed) -> DataFrame:
        dated_claims = dataset.valid(feed).filter(f"{feed.version} IS NOT NULL")
        columns = ["claim_id", feed.version, *_TRACKED_COLUMNS]
        return feed.winners(dated_claims, columns, within=[feed.version]).selectExpr(
            f"'{feed.name}' AS feed",
            "claim_id",
            f"{feed.version} AS valid_from",
            *_TRACKED_COLUMNS,
        )

    versions = union_all(get_feed_versions(feed) for feed in CLAIM_FEEDS)
    return with_adjacent_rows(
        versions, ["claim_id", "feed"], ["valid_from"], time_bucket("valid_from", 1)
    )


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each claim's audit trail: every valid version with its validity interval."""
    return _get_claim_versions(open_dataset(spark, data_dir)).selectExpr(
        "feed",
        "claim_id",
        "valid_from",
        "following.valid_from AS valid_to",
        "int(position) AS version_no",
        *_TRACKED_COLUMNS,
    )


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, duration and amount change of each claim status transition."""
    hours = hours_between("valid_from", "following.valid_from")
    return aggregate(
        _get_claim_versions(open_dataset(spark, data_dir)).filter(
            "following IS NOT NULL"
        ),
        ["feed", "status AS from_status", "following.status AS to_status"],
        step_count="count(*)",
        mean_hours=f"avg({hours})",
        max_hours=f"max({hours})",
        amount_change=money_sum("following.amount - amount"),
    )
