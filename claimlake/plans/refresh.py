"""Bronze-to-silver processing with quarantine, and the scheduled refresh of all feeds.

Quarantine and silver each checkpoint the last bronze version they processed. A run that fails
between writes therefore needs no cleanup: the next run resumes from those checkpoints.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Lakehouse
from claimlake.feeds import FEEDS, MEMBERS, Feed
from claimlake.functions.clock import now, timestamp_literal
from claimlake.operators.versions import is_bulk, newer_rows
from claimlake.plans.catalog import Catalog
from claimlake.plans.ingest import append_deliveries, append_snapshot, ingest
from claimlake.session import default_settings, run_in_parallel
from claimlake.sources.database import DatabaseTable
from claimlake.sources.landing import JsonLines
from claimlake.sources.scratch import staged
from claimlake.sources.tables import ROW_GROUP_BYTES

_MAX_FILES_IN_MESSAGE = 20

_FILE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Each task sorts its entire input, so cap partitions at a size that fits in memory and at 32 files.
    "spark.sql.files.maxPartitionBytes": str(ROW_GROUP_BYTES),
    "spark.sql.files.openCostInBytes": str(ROW_GROUP_BYTES // 32),
}


class FailedLoadError(ValueError):
    """Raised when malformed files are rejected. The feed's other files are still loaded."""


def build_quarantine_rows(
    lake: Lakehouse, feed: Feed, conformed_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the conformed rows that fail validation, with an audit timestamp."""
    rejected_df = feed.failing(conformed_df, lake.as_of)
    return rejected_df.selectExpr("*", f"{timestamp_literal(run_at)} AS audit_ts")


def rebuild(
    lake: Lakehouse, feed: Feed, run_at: datetime, position: int | None = None
) -> None:
    """Fully reprocess a member, provider or diagnosis feed, e.g. after the as-of date changes."""
    if feed.version is not None:
        raise ValueError(
            f"{feed.name} is upserted; replay its quarantine to check rows again"
        )
    raw_df = lake.bronze(feed).read()
    lake.quarantine(feed).replace(
        build_quarantine_rows(lake, feed, feed.conform(raw_df), run_at), position
    )
    lake.silver(feed).replace(feed.latest(raw_df, lake.as_of), position)


def promote(lake: Lakehouse, feed: Feed, run_at: datetime) -> None:
    """Update quarantine and silver from bronze. Nothing is written if there are no new rows.

    Claim feeds are incremental: only new bronze rows are read and only changed claims are upserted.
    JSON lines in a small delivery are parsed once and staged for the run. A bulk delivery is read in
    a few passes, with no staging and at most one shuffle.
    """
    bronze = lake.bronze(feed)
    quarantine = lake.quarantine(feed)
    silver = lake.silver(feed)
    bronze_version = bronze.progress().version
    silver_position = silver.progress().position
    if bronze_version in (0, silver_position):
        return
    if feed.version is None:
        rebuild(lake, feed, run_at, bronze_version)
        return
    quarantine_position = quarantine.progress().position
    raw_df = bronze.appended_since(silver_position)
    fields_df = feed.prepare(raw_df)
    is_jsonl = isinstance(feed.source, JsonLines)
    is_bulk_load = is_bulk(raw_df)
    to_silver_rows = (
        feed.silver_rows_of_lines if is_jsonl and is_bulk_load else feed.silver_rows
    )
    with (
        staged(lake.spark, fields_df)
        if is_jsonl and not is_bulk_load
        else nullcontext(fields_df)
    ) as prepared_df:
        typed_df = feed.with_types(prepared_df)
        unvalidated_df = (
            typed_df
            if quarantine_position == silver_position
            else feed.conform(bronze.appended_since(quarantine_position))
        )
        quarantine.append(
            build_quarantine_rows(lake, feed, unvalidated_df, run_at), bronze_version
        )
        candidates_df = to_silver_rows(
            feed.passing(lake.standing(feed, typed_df), lake.as_of)
        )
        deduplicate = partial(lake.best_of_delivery, feed)
        with newer_rows(
            silver,
            candidates_df,
            feed.version,
            deduplicate,
            raw_df if is_bulk_load else None,
        ) as updates_df:
            silver.upsert(updates_df, bronze_version, grouped=is_bulk_load)


def backfill(lake: Lakehouse, feed: Feed, raw_df: DataFrame) -> None:
    """Load stored raw rows through to silver, skipping deliveries already in bronze."""
    run_at = now()
    with default_settings(lake.spark, _FILE_SETTINGS):
        append_deliveries(lake, feed, raw_df, run_at)
        promote(lake, feed, run_at)


def refresh(lake: Lakehouse, feed: Feed, run_at: datetime | None = None) -> None:
    """Load all pending files from a feed's landing directory through to silver, then stop."""
    run_at = run_at or now()
    failed_loads = lake.failed_loads(feed)
    previous_version = failed_loads.progress().version
    with default_settings(lake.spark, _FILE_SETTINGS):
        ingest(lake, feed, run_at)
        promote(lake, feed, run_at)
    if failed_loads.progress().version > previous_version:
        failures = failed_loads.appended_since(previous_version).take(
            _MAX_FILES_IN_MESSAGE
        )
        failure_summary = ", ".join(
            f"{row.source_file} ({row.problem})" for row in failures
        )
        raise FailedLoadError(
            f"refused {failure_summary}; all are listed in {failed_loads.folder.path}"
        )


def refresh_all(
    spark: SparkSession,
    root: str,
    as_of: date | None = None,
    run_at: datetime | None = None,
    *,
    feeds: Sequence[Feed] = FEEDS,
    enrolment: DatabaseTable | None = None,
    prefix: str = "",
) -> dict[str, Exception]:
    """Run the scheduled job: create the catalog if needed, then refresh the feeds in parallel.

    Members are loaded from the `enrolment` database, if given, and from landed Parquet snapshots.
    `prefix` is prepended to the catalog's database names. Returns the exception for each failed feed;
    the other feeds are still refreshed and visible in the gold views.
    """
    lake, run_at = Lakehouse(spark, root, as_of), run_at or now()
    catalog = Catalog(lake, prefix)
    if not catalog.exists():
        catalog.create()

    def try_refresh(feed: Feed) -> Exception | None:
        try:
            if enrolment and feed.name == MEMBERS.name:
                append_snapshot(lake, feed, enrolment.read(spark), run_at)
            refresh(lake, feed, run_at)
        except Exception as error:
            return error
        finally:
            catalog.follow(feed)
        return None

    with default_settings(spark, _FILE_SETTINGS):
        errors = run_in_parallel(spark, try_refresh, feeds)
    return {
        feed.name: error for feed, error in zip(feeds, errors, strict=True) if error
    }
