"""Corrections to stored claims: quarantine replay and delivery rollback.

Bronze is never modified. Each correction is recorded separately, and the latest version of each
affected claim is then recomputed from its full history. Corrections are therefore idempotent and
preserve earlier corrections.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Lakehouse, open_dataset
from claimlake.feeds import CLAIMS_BATCH, Feed
from claimlake.functions.clock import now, timestamp_literal
from claimlake.operators import aggregate
from claimlake.operators.joins import filter_by_keys
from claimlake.plans.refresh import build_quarantine_rows, backfill, promote
from claimlake.sources.landing import ORIGIN_COLUMNS
from claimlake.sources.scratch import materialize

# Fixes for formatting errors in otherwise valid batch claims.
BATCH_REPAIRS = {"status": "trim(status)", "amount": "translate(amount, '$,', '')"}


def _get_source_rows(feed: Feed, conformed: DataFrame) -> DataFrame:
    """Reconstruct the raw source rows from conformed rows."""
    return conformed.selectExpr(
        *(
            f"raw_{name} AS {name}" if f"raw_{name}" in feed.evidence else name
            for name in (*feed.raw_columns, *ORIGIN_COLUMNS)
        )
    )


def _recompute_latest_versions(
    lake: Lakehouse, feed: Feed, claims: DataFrame
) -> DataFrame:
    """Recompute the latest version of each of the given claims.

    Their rows are filtered and materialized first to avoid revalidating the rest of bronze.
    """
    claim_history = filter_by_keys(
        feed.conform(lake.candidates(feed)), claims, feed.key
    )
    return feed.latest(materialize(_get_source_rows(feed, claim_history)), lake.as_of)


def replay_quarantine(
    lake: Lakehouse, feed: Feed, repairs: Mapping[str, str], run_at: datetime
) -> DataFrame:
    """Repair and revalidate a claim feed's quarantined rows, then backfill silver.

    `repairs` maps raw columns to SQL expressions. Rows that still fail stay in quarantine. Returns
    the claims that were INSERTED, or whose amount, status or version was UPDATED.
    """
    promote(lake, feed, run_at)
    repair_exprs = (f"{repairs.get(name, name)} AS {name}" for name in feed.raw_columns)
    repaired = _get_source_rows(feed, lake.quarantine(feed).read()).selectExpr(
        *repair_exprs, *ORIGIN_COLUMNS
    )
    valid_rows = feed.valid(repaired, lake.as_of)
    silver_before = lake.current(feed)

    corrected_at_expr = f"{timestamp_literal(run_at)} AS corrected_at"
    lake.repairs(feed).append(
        _get_source_rows(feed, valid_rows).selectExpr("*", corrected_at_expr)
    )
    latest = _recompute_latest_versions(lake, feed, valid_rows)
    lake.silver(feed).upsert(latest)
    lake.quarantine(feed).replace(
        build_quarantine_rows(lake, feed, feed.conform(repaired), run_at)
    )

    tracked_fields = f"struct(amount, status, {feed.version})"
    previous = filter_by_keys(silver_before, latest, feed.key).selectExpr(
        feed.key, f"{tracked_fields} AS previous"
    )
    changed = latest.join(previous, feed.key, "left").filter(
        f"NOT previous <=> {tracked_fields}"
    )
    return changed.selectExpr(
        feed.key,
        "if(previous IS NULL, 'INSERTED', 'UPDATED') AS outcome",
        "previous.amount AS previous_amount",
        "amount",
        "status",
        feed.version,
    )


def rollback_delivery(lake: Lakehouse, feed: Feed, landed_at: datetime) -> DataFrame:
    """Roll back one delivery from a claim feed's silver table, preserving later deliveries.

    Returns the claims whose current version came from that delivery. Each is RESTORED to its latest
    remaining version, or REMOVED if it has none.
    """
    promote(lake, feed, now())
    landed_at_sql = timestamp_literal(landed_at)
    withdrawal_sql = f"SELECT {landed_at_sql} AS landed_at, {timestamp_literal(now())} AS corrected_at"
    lake.withdrawals(feed).append(lake.spark.sql(withdrawal_sql))
    affected_claims = lake.current(feed).filter(f"landed_at = {landed_at_sql}")
    latest = _recompute_latest_versions(lake, feed, affected_claims)
    lake.silver(feed).upsert(latest, remove=affected_claims)

    withdrawn = affected_claims.selectExpr(feed.key, "amount AS withdrawn_amount")
    return withdrawn.join(latest, feed.key, "left").selectExpr(
        feed.key,
        "if(landed_at IS NULL, 'REMOVED', 'RESTORED') AS outcome",
        "withdrawn_amount",
        "amount",
        "status",
        feed.version,
        "source_file",
    )


def _create_scratch_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    dataset = open_dataset(spark, data_dir)
    lake = Lakehouse.scratch(dataset)
    backfill(lake, CLAIMS_BATCH, dataset.raw(CLAIMS_BATCH))
    return lake


def _largest_delivery(raw: DataFrame) -> datetime:
    delivery_sizes = aggregate(
        raw, ["unix_micros(landed_at) AS micros"], size="count(*)"
    )
    (micros,) = delivery_sizes.selectExpr(
        "coalesce(min_by(micros, struct(-size, micros)), 0)"
    ).first()
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined batch claims with the standard repairs, on a scratch copy of the data."""
    return replay_quarantine(
        _create_scratch_lakehouse(spark, data_dir), CLAIMS_BATCH, BATCH_REPAIRS, now()
    )


def claims_rollback(
    spark: SparkSession, data_dir: str, landed_at: datetime | None = None
) -> DataFrame:
    """Roll back a delivery of batch claims, by default the largest, on a scratch copy of the data."""
    lake = _create_scratch_lakehouse(spark, data_dir)
    landed_at = landed_at or _largest_delivery(lake.raw(CLAIMS_BATCH))
    return rollback_delivery(lake, CLAIMS_BATCH, landed_at)
