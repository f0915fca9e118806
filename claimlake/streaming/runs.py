"""Helpers for running streams with the availableNow trigger, and the base class for monitors."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.datasets import Dataset, Lakehouse
from claimlake.feeds import CLAIMS_STREAM, Feed
from claimlake.functions.clock import time_bucket
from claimlake.operators import aggregate
from claimlake.operators.joins import lookup, filter_by_keys
from claimlake.session import STATE_SETTINGS, default_settings
from claimlake.sources.folders import Folder
from claimlake.sources.scratch import staged
from claimlake.sources.tables import AppendTable, KeyedTable, StoredTable


def run_available_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: Folder,
    sink: StoredTable,
) -> None:
    """Call `process_batch` with each pending micro-batch and its ID, then stop.

    A failed batch is replayed with the same ID. If `sink` has commits but the checkpoint is missing,
    this raises: batch IDs would restart at 0 and `sink` would mistake new batches for replays.
    """
    if not checkpoint.exists() and sink.progress().position >= 0:
        raise FileNotFoundError(
            f"{sink.folder.path} has lost its checkpoint {checkpoint.path}"
        )
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint.path
    ).awaitTermination()


def deduplicate_stream(stream: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the micro-batch where it first appears.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated event does not skew one task. There is no watermark: duplicates can be arbitrarily late.
    """
    columns = list(columns)
    timestamped = stream.selectExpr(*columns, "current_timestamp() AS _batch_time")
    flagged = aggregate(
        timestamped, columns, _is_new="min(_batch_time) = max(_batch_time)"
    )
    return flagged.filter("_is_new").drop("_is_new")


def write_micro_batch(
    table: AppendTable | KeyedTable, rows: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch of a stateful stream directly to a table.

    An already committed batch goes to the noop sink, since Spark only saves state if the batch is evaluated.
    """
    if table.progress().position == batch_id:
        rows.write.save(format="noop", mode="append")
    elif isinstance(table, KeyedTable):
        table.upsert(rows, batch_id)
    else:
        table.append(rows, batch_id)


def week_of(timestamp_expr: str) -> str:
    """Return the SQL expression for the `week` column used to cluster and filter monitor history."""
    return f"{time_bucket(timestamp_expr, 168)} AS week"


def nearby_weeks_filter(rows: DataFrame, margin_weeks: int = 0) -> Column:
    """Return a predicate matching weeks within `margin_weeks` of any week in `rows`.

    The number of collected weeks is bounded by the date range. Parquet statistics and dictionary
    filtering let the scan skip row groups with no matching week.
    """
    weeks = [week for (week,) in rows.selectExpr("week").distinct().collect()]
    nearby_weeks = {
        week + offset
        for week in weeks
        for offset in range(-margin_weeks, margin_weeks + 1)
    }
    return F.expr(
        f"week IN ({', '.join(map(str, sorted(nearby_weeks)))})"
        if nearby_weeks
        else "false"
    )


def append_new_rows(table: AppendTable, rows: DataFrame, batch_id: int) -> DataFrame:
    """Append and return the distinct rows not already in the table. A retry returns the same rows.

    A monitor that already needs a history table can use this instead of also keeping streaming state.
    Only the weeks present in `rows` are read. If the table has a `batch` column, it records the
    micro-batch that inserted each row.
    """
    columns = rows.columns
    with staged(table.spark, rows.distinct()) as incoming:
        existing = filter_by_keys(
            table.read().filter(nearby_weeks_filter(incoming)), incoming, *columns
        )
        new_rows = lookup(
            incoming,
            existing.selectExpr(*columns),
            *columns,
            how="left_anti",
            null_safe=True,
        )
        table.append(new_rows.selectExpr("*", f"{batch_id} AS batch"), batch_id)
    return table.last_appended()


def _repartition_for_write(rows: DataFrame) -> DataFrame:
    return (
        rows.orderBy("week", F.hash(*rows.columns))
        if "week" in rows.columns
        else rows.hint("rebalance")
    )


class Monitor(ABC):
    """A streaming job that reads the bronze tables of `FEEDS` and incrementally updates `table`.

    Every write records its micro-batch ID, so output is exactly-once wherever a run is interrupted.
    Members and providers are read from `parties`, which defaults to the same lakehouse.
    """

    NAME: str
    FEEDS: tuple[Feed, ...] = (CLAIMS_STREAM,)

    def __init__(self, lake: Lakehouse, parties: Dataset | None = None):
        self.spark = lake.spark
        self.lake = lake
        self.parties = parties or lake
        self.folder = lake.root / "ops" / "monitors" / self.NAME

    @property
    @abstractmethod
    def table(self) -> AppendTable | KeyedTable:
        """The monitor's output table."""

    @property
    def tables(self) -> list[AppendTable | KeyedTable]:
        """The output table and any history tables the monitor maintains."""
        return [self.table]

    @abstractmethod
    def select(self) -> DataFrame:
        """Return the monitor's input stream."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the input stream."""

    def result(self) -> DataFrame:
        """Return the monitor's current results."""
        return self.table.read()

    def run(self) -> None:
        """Process all data ingested into bronze since the last run."""
        with default_settings(self.spark, STATE_SETTINGS):
            run_available_batches(
                self.select(), self.apply, self.folder / "checkpoint", self.table
            )

    def compact(self) -> None:
        """Compact the files written by micro-batches, unless the last batch is only partially committed."""
        if len({table.progress().position for table in self.tables}) > 1:
            return
        for table in self.tables:
            if isinstance(table, KeyedTable):
                table.compact()
            elif table.has_changes():
                table.rearrange(_repartition_for_write, {})

    def _lines(self, feed: Feed = CLAIMS_STREAM) -> DataFrame:
        return self.lake.bronze(feed).stream(self.folder / "bookmarks" / feed.name)

    def _valid(self, feed: Feed = CLAIMS_STREAM) -> DataFrame:
        return feed.valid(self._lines(feed))

    def _timed(self, feed: Feed = CLAIMS_STREAM) -> DataFrame:
        return self._valid(feed).filter(f"{feed.version} IS NOT NULL")
