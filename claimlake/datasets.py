"""Data sources for reports: a lakehouse, or an extract of raw tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.feeds import MEMBERS, Feed
from claimlake.functions.clock import now, timestamp_literal
from claimlake.operators import union_all
from claimlake.operators.joins import lookup, filter_by_keys
from claimlake.sources.buckets import BucketedTable
from claimlake.sources.folders import Folder
from claimlake.sources.landing import LINEAGE_COLUMNS, ORIGIN_COLUMNS
from claimlake.sources.scratch import create_scratch_path
from claimlake.sources.tables import AppendTable, Columns, KeyedTable, to_ddl

# The as-of date for validation. If unset, a lakehouse uses today's date, while an extract,
# being a static snapshot, uses a fixed date.
AS_OF_CONF_KEY = "spark.claimlake.asOf"
DEFAULT_EXTRACT_DATE = date(2025, 1, 1)

REVIEWS = "fraud_reviews"
REVIEW_COLUMNS = {
    "claim_id": "string",
    "reviewed_at": "timestamp",
    "is_fraud": "boolean",
}
ERASURE_COUNTS = ("bronze_rows", "quarantined_rows", "silver_rows", "unlinked_claims")


class Dataset(ABC):
    """Read interface for the five feeds at each processing stage, and for fraud reviews."""

    def __init__(self, spark: SparkSession, root: str, as_of: date | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self.as_of = as_of or date.fromisoformat(
            spark.conf.get(AS_OF_CONF_KEY, str(self._default_date()))
        )

    def _default_date(self) -> date:
        return now().date()

    @abstractmethod
    def raw(self, feed: Feed) -> DataFrame:
        """Return all rows as received."""

    @abstractmethod
    def valid(self, feed: Feed) -> DataFrame:
        """Return the conformed rows eligible for silver, including superseded versions."""

    @abstractmethod
    def rejected(self, feed: Feed) -> DataFrame:
        """Return the rows that fail validation, with their errors."""

    @abstractmethod
    def current(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the silver rows, optionally selecting only `columns`."""

    @abstractmethod
    def reviews(self) -> DataFrame:
        """Return the fraud reviews."""

    def conformed(self, feed: Feed) -> DataFrame:
        """Return all rows, typed but not yet validated."""
        return feed.conform(self.raw(feed))

    def valid_at(self, feed: Feed, timestamps: Sequence[datetime]) -> DataFrame:
        """Return the rows eligible for silver at each timestamp, tagged with it in `as_of`."""
        timestamps_sql = (
            f"array_distinct(array({', '.join(map(timestamp_literal, timestamps))}))"
        )
        landed_df = self.valid(feed).filter(f"landed_at <= array_max({timestamps_sql})")
        return landed_df.selectExpr("*", f"explode({timestamps_sql}) AS as_of").filter(
            "landed_at <= as_of"
        )

    def _parquet(self, folder: Folder, columns: Columns) -> DataFrame:
        """Read Parquet with an explicit schema, so timezone-naive timestamps are read as UTC."""
        return self.spark.read.schema(to_ddl(columns)).parquet(folder.path)


class Extract(Dataset):
    """A folder with one raw `<feed>.parquet` table per feed. Later stages are computed on read."""

    def _default_date(self) -> date:
        return DEFAULT_EXTRACT_DATE

    def raw(self, feed: Feed) -> DataFrame:
        return self._parquet(self.root / f"{feed.name}.parquet", feed.raw_columns)

    def valid(self, feed: Feed) -> DataFrame:
        return feed.valid(self.raw(feed), self.as_of)

    def rejected(self, feed: Feed) -> DataFrame:
        return feed.failing(self.conformed(feed), self.as_of).drop(*ORIGIN_COLUMNS)

    def current(self, feed: Feed, *columns: str) -> DataFrame:
        return feed.winners(self.valid(feed), columns)

    def reviews(self) -> DataFrame:
        return self._parquet(self.root / f"{REVIEWS}.parquet", REVIEW_COLUMNS)


class Lakehouse(Dataset):
    """The landing zone, storage layers and checkpoints under one root."""

    @classmethod
    def scratch(cls, dataset: Dataset) -> Lakehouse:
        """Create an empty, application-scoped lakehouse with the same as-of date as `dataset`."""
        return cls(
            dataset.spark,
            create_scratch_path(dataset.spark, "lakehouse"),
            dataset.as_of,
        )

    def exists(self) -> bool:
        """Return whether anything has been initialised or ingested under the root."""
        return (self.root / "bronze").exists()

    def landing(self, feed: Feed) -> Folder:
        """Return the landing folder for the feed's source files."""
        return self.root / "landing" / feed.name

    def checkpoint(self, feed: Feed) -> Folder:
        """Return the checkpoint folder that tracks the feed's ingested files."""
        return self.root / "ops" / "checkpoints" / feed.name

    def bronze(self, feed: Feed) -> AppendTable:
        """Return the table of all raw rows, with their origin columns."""
        return AppendTable(
            self.root / "bronze" / feed.name, {**feed.raw_columns, **ORIGIN_COLUMNS}
        )

    def quarantine(self, feed: Feed) -> AppendTable:
        """Return the table of rejected rows, with their validation timestamps."""
        columns = {**feed.rejected_columns, **ORIGIN_COLUMNS, "audit_ts": "timestamp"}
        return AppendTable(self.root / "quarantine" / feed.name, columns)

    def silver(self, feed: Feed) -> KeyedTable:
        """Return the table of valid rows deduplicated by key, with their origin columns."""
        table_cls = BucketedTable if feed.version else KeyedTable
        return table_cls(
            self.root / "silver" / feed.name,
            {**feed.columns, **ORIGIN_COLUMNS},
            [feed.key],
            feed.required,
        )

    def failed_loads(self, feed: Feed) -> AppendTable:
        """Return the table of files rejected by strict ingestion, with the reason for each."""
        columns = {**LINEAGE_COLUMNS, "problem": "string", **ORIGIN_COLUMNS}
        return AppendTable(self.root / "ops" / "failed_loads" / feed.name, columns)

    def repairs(self, feed: Feed) -> AppendTable:
        """Return the table of raw rows that were rejected, then repaired and accepted."""
        columns = {**feed.raw_columns, **ORIGIN_COLUMNS, "corrected_at": "timestamp"}
        return AppendTable(self.root / "ops" / "repairs" / feed.name, columns)

    def withdrawals(self, feed: Feed) -> AppendTable:
        """Return the table of rolled-back deliveries, whose rows stay in bronze for audit only."""
        columns = {"landed_at": "timestamp", "corrected_at": "timestamp"}
        return AppendTable(self.root / "ops" / "withdrawals" / feed.name, columns)

    def erasures(self) -> AppendTable:
        """Return the log of erased member ids and row counts per run. It holds no other personal data."""
        columns = {
            "member_id": "string",
            **dict.fromkeys(ERASURE_COUNTS, "bigint"),
            "erased_at": "timestamp",
        }
        return AppendTable(self.root / "ops" / "erasures", columns)

    def unerased(self, feed: Feed, raw_df: DataFrame) -> DataFrame:
        """Filter out the raw rows of members who were erased after the row's snapshot was taken."""
        if feed.name != MEMBERS.name or not self.erasures().folder.exists():
            return raw_df
        erased_df = (
            self.erasures().read().selectExpr("member_id AS erased_id", "erased_at")
        )
        return raw_df.join(
            erased_df,
            F.expr("trim(member_id) = erased_id AND landed_at <= erased_at"),
            "left_anti",
        )

    def has_delivery(self, feed: Feed, landed_at: datetime) -> bool:
        """Return whether bronze contains any row with the given `landed_at`."""
        return (
            not self.raw(feed)
            .filter(f"landed_at = {timestamp_literal(landed_at)}")
            .isEmpty()
        )

    def standing(
        self, feed: Feed, df: DataFrame, correction_filter: str = "true"
    ) -> DataFrame:
        """Filter out deliveries withdrawn by a correction that matches `correction_filter`."""
        withdrawals = self.withdrawals(feed)
        if not withdrawals.folder.exists():
            return df
        withdrawn_df = (
            withdrawals.read().filter(correction_filter).selectExpr("landed_at")
        )
        return lookup(df, withdrawn_df, "landed_at", how="left_anti")

    def candidates(self, feed: Feed, correction_filter: str = "true") -> DataFrame:
        """Return the raw input to silver: bronze plus repairs, excluding withdrawn deliveries."""
        repaired_df = (
            self.repairs(feed).read().filter(correction_filter).drop("corrected_at")
        )
        return self.standing(
            feed, self.bronze(feed).read().unionByName(repaired_df), correction_filter
        )

    def best_of_delivery(self, feed: Feed, keys_df: DataFrame) -> DataFrame:
        """Return the top-ranked row for each key and `landed_at` in `keys_df`, across that delivery's files."""
        delivered_df = feed.valid(
            filter_by_keys(self.candidates(feed), keys_df, "landed_at"), self.as_of
        )
        return feed.silver_rows(
            filter_by_keys(delivered_df, keys_df, feed.key, "landed_at")
        )

    def raw(self, feed: Feed) -> DataFrame:
        return self.bronze(feed).read().drop(*ORIGIN_COLUMNS)

    def valid(self, feed: Feed) -> DataFrame:
        return feed.valid(self.candidates(feed), self.as_of)

    def valid_at(self, feed: Feed, timestamps: Sequence[datetime]) -> DataFrame:
        """Return the valid rows as of each timestamp, ignoring later corrections to preserve history."""

        def snapshot_at(timestamp_sql: str) -> DataFrame:
            landed_df = self.candidates(
                feed, f"corrected_at <= {timestamp_sql}"
            ).filter(f"landed_at <= {timestamp_sql}")
            return feed.valid(landed_df, self.as_of).selectExpr(
                "*", f"{timestamp_sql} AS as_of"
            )

        return union_all(
            map(snapshot_at, dict.fromkeys(map(timestamp_literal, timestamps)))
        )

    def rejected(self, feed: Feed) -> DataFrame:
        return self.quarantine(feed).read().selectExpr(*feed.rejected_columns)

    def current(self, feed: Feed, *columns: str) -> DataFrame:
        return self.silver(feed).read().selectExpr(*(columns or feed.columns))

    def reviews(self) -> DataFrame:
        return self._parquet(self.root / "landing" / REVIEWS, REVIEW_COLUMNS)


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open `data_dir` as a lakehouse if it contains one, otherwise as an extract."""
    lake = Lakehouse(spark, data_dir)
    return lake if lake.exists() else Extract(spark, data_dir)
