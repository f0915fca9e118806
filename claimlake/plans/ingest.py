"""Exactly-once ingestion of files and snapshots from the landing zone into bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from claimlake.datasets import Lakehouse
from claimlake.feeds import Feed
from claimlake.functions.clock import timestamp_literal
from claimlake.operators.joins import lookup
from claimlake.sources.landing import (
    LINEAGE_COLUMNS,
    Snapshots,
    StrictCsv,
    with_lineage,
    with_origin,
)
from claimlake.sources.scratch import staged
from claimlake.sources.tables import to_ddl
from claimlake.streaming.runs import run_available_batches


def _with_ingest_metadata(df: DataFrame, run_at: datetime) -> DataFrame:
    return with_origin(
        df.selectExpr("*", f"{timestamp_literal(run_at)} AS ingested_at")
    )


def ingest(lake: Lakehouse, feed: Feed, run_at: datetime) -> None:
    """Append all new data in the feed's landing folder to bronze, then stop.

    For strict feeds, a file that fails validation is skipped entirely and recorded as a failed load.
    """
    landing = lake.landing(feed)
    bronze = lake.bronze(feed)
    source = feed.source
    checkpoint = lake.checkpoint(feed)
    landing.create()
    bronze.create()

    def append_members(df: DataFrame, batch_id: int) -> None:
        bronze.append(_with_ingest_metadata(lake.unerased(feed, df), run_at), batch_id)

    if isinstance(source, Snapshots):
        run_available_batches(
            source.stream(lake.spark, landing.path, to_ddl(feed.raw_columns)),
            append_members,
            checkpoint,
            bronze,
        )
        return

    def append_all(lines: DataFrame, batch_id: int) -> None:
        bronze.append(_with_ingest_metadata(with_lineage(lines), run_at), batch_id)

    def append_valid_files(lines: DataFrame, batch_id: int) -> None:
        with staged(lake.spark, source.inspect(lines)) as files:
            failed_files = files.filter("problem IS NOT NULL").selectExpr(
                *LINEAGE_COLUMNS, "source_path", "problem"
            )
            if not failed_files.isEmpty():
                lake.failed_loads(feed).append(
                    _with_ingest_metadata(failed_files.distinct(), run_at), batch_id
                )
            bronze.append(
                _with_ingest_metadata(source.sound_records(lines, files), run_at),
                batch_id,
            )

    append_batch = append_valid_files if isinstance(source, StrictCsv) else append_all
    run_available_batches(
        source.stream(lake.spark, landing.path), append_batch, checkpoint, bronze
    )


def append_deliveries(
    lake: Lakehouse, feed: Feed, raw: DataFrame, run_at: datetime
) -> None:
    """Append the deliveries in `raw` whose `landed_at` is not yet in bronze.

    Used to backfill a feed from stored rows. Each delivery in `raw` must be complete.
    """
    bronze, raw = lake.bronze(feed), lake.unerased(feed, raw)
    if bronze.progress().version == 0:
        bronze.append(_with_ingest_metadata(raw, run_at))
        return
    incoming, existing = (
        df.selectExpr("landed_at").distinct() for df in (raw, bronze.read())
    )
    with staged(
        lake.spark, incoming.join(existing, "landed_at", "left_anti")
    ) as new_deliveries:
        if not new_deliveries.isEmpty():
            bronze.append(
                _with_ingest_metadata(
                    lookup(raw, new_deliveries, "landed_at", how="left_semi"), run_at
                )
            )


def append_snapshot(
    lake: Lakehouse, feed: Feed, df: DataFrame, snapshot_at: datetime
) -> None:
    """Append a full source table snapshot to bronze. A retry with the same `snapshot_at` skips the read."""
    if not lake.has_delivery(feed, snapshot_at):
        rename_exprs = (
            f"{source_col} AS {target_col}"
            for source_col, target_col in feed.source.header.items()
        )
        snapshot = df.selectExpr(
            *rename_exprs, f"{timestamp_literal(snapshot_at)} AS landed_at"
        )
        lake.bronze(feed).append(_with_ingest_metadata(snapshot, snapshot_at))
