"""Change data capture across member snapshots, and member plan history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Dataset, open_dataset
from claimlake.feeds import MEMBERS
from claimlake.feeds.members import ATTRIBUTES
from claimlake.functions import labels_where
from claimlake.functions.clock import date_literal, time_bucket, utc_date
from claimlake.operators import aggregate
from claimlake.operators.joins import as_of_join, lookup
from claimlake.operators.ordering import with_adjacent_rows
from claimlake.plans.gold import current_claims
from claimlake.sources.scratch import materialize

_COVERAGE_COLUMNS = ("plan_type", "region", "is_active")


def _get_snapshot_intervals(snapshots: DataFrame) -> DataFrame:
    return materialize(
        snapshots.selectExpr("landed_at")
        .distinct()
        .selectExpr("*", "lead(landed_at) OVER (ORDER BY landed_at) AS next_snapshot")
    )


def _ceil_to_date(instant: str) -> str:
    return f"{utc_date(f'{instant} - INTERVAL 1 MICROSECOND')} + 1"


def member_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect inserts, updates and deletes between consecutive snapshots, including invalid rows.

    Members are deduplicated to one row per snapshot first, so window partitions stay small.
    """
    snapshots = open_dataset(spark, data_dir).conformed(MEMBERS)
    members = MEMBERS.winners(
        snapshots.filter("member_id IS NOT NULL"), within=["landed_at"]
    )
    window = "OVER (PARTITION BY member_id ORDER BY landed_at)"
    changed_columns = labels_where(
        {name: f"NOT {name} <=> lag({name}) {window}" for name in ATTRIBUTES}
    )
    diffs = lookup(members, _get_snapshot_intervals(snapshots), "landed_at").selectExpr(
        "member_id",
        "landed_at",
        "next_snapshot",
        f"lag(next_snapshot) {window} <=> landed_at AS was_there",
        f"lead(landed_at) {window} <=> next_snapshot AS stays",
        f"{changed_columns} AS changed",
    )
    changes = diffs.selectExpr(
        "member_id",
        """stack(3,
            NOT was_there, landed_at, 'INSERT', array_repeat('', 0),
            was_there AND size(changed) > 0, landed_at, 'UPDATE', changed,
            NOT stays, next_snapshot, 'DELETE', array_repeat('', 0)
        ) AS (happened, landed_at, change_type, changed_columns)""",
    )
    return changes.filter("happened").selectExpr(
        "landed_at", "member_id", "change_type", "changed_columns"
    )


def _get_dated_members(dataset: Dataset) -> DataFrame:
    return dataset.valid(MEMBERS).filter("last_updated IS NOT NULL")


def member_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of members' plan, region and active flag, without gaps or overlaps."""
    columns = ("member_id", "last_updated", *_COVERAGE_COLUMNS)
    dated_members = _get_dated_members(open_dataset(spark, data_dir))

    def with_adjacent_versions(df: DataFrame) -> DataFrame:
        return with_adjacent_rows(
            df, ["member_id"], ["last_updated"], time_bucket("last_updated", 1)
        )

    is_unchanged = " AND ".join(
        f"{name} <=> previous.{name}" for name in _COVERAGE_COLUMNS
    )
    versions = with_adjacent_versions(
        MEMBERS.winners(dated_members, columns, within=["last_updated"])
    )
    period_starts = versions.filter(
        f"previous IS NULL OR NOT ({is_unchanged})"
    ).selectExpr(*columns)
    return with_adjacent_versions(period_starts).selectExpr(
        "member_id",
        "last_updated AS valid_from",
        "following.last_updated AS valid_to",
        *_COVERAGE_COLUMNS,
    )


def cover_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's coverage periods by `plan_type`, from `first_day` to `last_day` inclusive.

    A day is covered if the member was active at its start, coverage was effective, and the member had
    not been permanently removed from the snapshots. Open periods run to the end of the as-of month.
    """
    dataset = open_dataset(spark, data_dir)
    snapshots = dataset.conformed(MEMBERS)
    last_seen = lookup(
        aggregate(snapshots, ["member_id"], landed_at="max(landed_at)"),
        _get_snapshot_intervals(snapshots),
        "landed_at",
    )
    bounds = dataset.current(MEMBERS, "member_id", "effective_date").join(
        last_seen, "member_id"
    )
    active_periods = lookup(
        member_plan_history(spark, data_dir).filter("is_active"),
        bounds,
        "member_id",
        how="inner",
    )
    exclusive_end = _ceil_to_date("least(valid_to, next_snapshot)")
    return active_periods.selectExpr(
        "member_id",
        "plan_type",
        f"greatest({_ceil_to_date('valid_from')}, effective_date) AS first_day",
        f"least({exclusive_end} - 1, last_day({date_literal(dataset.as_of)})) AS last_day",
    ).filter("first_day <= last_day")


def claims_plan_at_claim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each claim with the member's plan at the start of the claim date and their current plan."""
    dataset = open_dataset(spark, data_dir)
    claims = materialize(
        current_claims(dataset, "claim_id", "member_id", "claim_date", "amount")
    )

    start_date_expr = f"{_ceil_to_date('last_updated')} AS claim_date"
    changes = MEMBERS.winners(
        _get_dated_members(dataset).selectExpr("*", start_date_expr),
        ["member_id", "claim_date", "plan_type", "is_active"],
        within=["claim_date"],
    ).withColumnsRenamed({"plan_type": "plan_then", "is_active": "active_then"})
    current_plans = dataset.current(MEMBERS, "member_id", "plan_type").toDF(
        "member_id", "plan_now"
    )
    plans = as_of_join(claims, changes, "member_id", "claim_date").join(
        current_plans, "member_id", "left"
    )

    return lookup(claims, plans, "member_id", "claim_date", null_safe=True).selectExpr(
        "*", "coalesce(plan_then != plan_now, false) AS plan_changed"
    )
