"""Member erasure from bronze, quarantine and silver. Claims are retained with no matching member.

All three tables are rewritten without the erased members. Older table versions still contain them,
so an erasure is complete only once storage retention has expired the folders listed by
`superseded_member_folders`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import ERASURE_COUNTS, Dataset, Lakehouse, open_dataset
from claimlake.feeds import MEMBERS
from claimlake.functions.clock import now, timestamp_literal
from claimlake.operators import aggregate, union_all
from claimlake.operators.joins import lookup
from claimlake.plans.gold import current_claims
from claimlake.plans.refresh import backfill, promote
from claimlake.sources.scratch import materialize, create_scratch_folder


def find_departed_members(dataset: Dataset) -> DataFrame:
    """Return each `member_id` found in an earlier snapshot but not the latest, including invalid rows."""
    members = aggregate(
        dataset.conformed(MEMBERS), ["member_id"], last_seen="max(landed_at)"
    )
    latest_snapshot_at = dataset.raw(MEMBERS).selectExpr("max(landed_at)").scalar()
    return (
        members.filter(members.last_seen < latest_snapshot_at)
        .filter("member_id IS NOT NULL")
        .select("member_id")
    )


def _count_member_rows(lake: Lakehouse, ids: DataFrame, claims: DataFrame) -> DataFrame:
    """Count the rows for each member id in the three member tables and in `claims`."""
    tables = (
        lake.conformed(MEMBERS),
        lake.rejected(MEMBERS),
        lake.current(MEMBERS),
        claims,
    )
    tagged_rows = union_all(
        df.selectExpr("member_id", f"true AS {name}")
        for name, df in zip(ERASURE_COUNTS, tables)
    )
    row_counts = aggregate(
        tagged_rows,
        ["member_id"],
        **{name: f"count({name})" for name in ERASURE_COUNTS},
    )
    count_exprs = (f"coalesce({name}, 0) AS {name}" for name in ERASURE_COUNTS)
    return ids.join(row_counts, "member_id", "left").selectExpr(
        "member_id", *count_exprs
    )


def erase_members(
    lake: Lakehouse,
    members: DataFrame,
    run_at: datetime,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Delete each `member_id` in `members` from the member tables and write an audit record.

    Ids are trimmed before matching, and null ids are ignored. Returns each id's deleted row counts
    and its number of orphaned `claims` (by default the lakehouse's current claims). These counts are
    appended to the erasures table before deletion, so a failed run loses no counts and can be retried.
    """
    promote(lake, MEMBERS, run_at)
    ids = (
        members.selectExpr("trim(member_id) AS member_id")
        .filter("member_id IS NOT NULL")
        .distinct()
    )
    audit = materialize(
        _count_member_rows(
            lake, ids, current_claims(lake, "member_id") if claims is None else claims
        )
    )
    lake.erasures().append(
        audit.selectExpr("*", f"{timestamp_literal(run_at)} AS erased_at")
    )
    ids_to_erase = audit.filter("bronze_rows > 0").selectExpr("member_id AS _erased")

    def exclude_erased_members(df: DataFrame) -> DataFrame:
        with_join_key = df.selectExpr("*", "trim(member_id) AS _erased")
        return lookup(with_join_key, ids_to_erase, "_erased", how="left_anti").drop(
            "_erased"
        )

    if not ids_to_erase.isEmpty():
        # Rewrite bronze first: if the run then fails, any refresh rebuilds quarantine and silver from it.
        bronze = lake.bronze(MEMBERS)
        bronze.rearrange(exclude_erased_members, {})
        for table in (lake.quarantine(MEMBERS), lake.silver(MEMBERS)):
            table.replace(
                exclude_erased_members(table.read()), bronze.progress().version
            )
    return audit


def superseded_member_folders(lake: Lakehouse) -> list[str]:
    """List the member table folders that readers no longer need and that may contain erased members."""
    tables = (lake.bronze(MEMBERS), lake.quarantine(MEMBERS), lake.silver(MEMBERS))
    return [path for table in tables for path in table.superseded()]


def members_erasure(
    spark: SparkSession, data_dir: str, members: DataFrame | None = None
) -> DataFrame:
    """Erase members, by default those missing from the latest snapshot, on a scratch copy of the data.

    This run creates every folder in the copy, so it can also safely delete the superseded ones.
    """
    dataset = open_dataset(spark, data_dir)
    scratch_folder = create_scratch_folder(spark, "erasure")
    lake = Lakehouse(spark, scratch_folder.path, dataset.as_of)
    backfill(lake, MEMBERS, dataset.raw(MEMBERS))
    members = find_departed_members(lake) if members is None else members
    audit = erase_members(lake, members, now(), current_claims(dataset, "member_id"))
    for path in superseded_member_folders(lake):
        scratch_folder.remove_part(path)
    return audit
