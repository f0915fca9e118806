"""Monitors that track the current version of each claim."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import CLAIMS_STREAM
from claimlake.functions import MONEY_TOTAL_TYPE
from claimlake.functions.clock import hours_between
from claimlake.operators import aggregate
from claimlake.operators.joins import filter_by_keys
from claimlake.operators.versions import newer_rows
from claimlake.sources.buckets import BucketedTable
from claimlake.sources.scratch import staged
from claimlake.sources.tables import AppendTable, KeyedTable
from claimlake.streaming.runs import Monitor


class _ClaimMonitor(Monitor):
    """Keeps `table` in sync with the current claims as new versions arrive and deliveries are withdrawn."""

    @property
    def claims(self) -> KeyedTable:
        """State table with the latest version of each claim processed by this monitor."""
        value_columns = (
            "provider_id",
            "claim_date",
            "amount",
            "status",
            "event_timestamp",
            "landed_at",
        )
        columns = CLAIMS_STREAM.types("claim_id", *value_columns)
        return BucketedTable(self.folder / "claims", columns, ["claim_id"])

    @property
    def tables(self) -> list[AppendTable | KeyedTable]:
        return [self.table, self.claims]

    @abstractmethod
    def _derive(self, claims_df: DataFrame) -> DataFrame:
        """Compute the rows of `table` for the given claims."""

    @abstractmethod
    def _follow(self, updates_df: DataFrame, batch_id: int) -> None:
        """Incrementally update `table` with new versions not yet written to `claims`."""

    def select(self) -> DataFrame:
        return self._lines()

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Apply new claim versions. `claims` is written last, so a retry still finds the versions to retract."""
        feed = CLAIMS_STREAM
        latest_df = feed.winners(
            feed.valid(self.lake.standing(feed, df)), list(self.claims.columns)
        )
        resolve_ties = partial(self.lake.best_of_delivery, feed)
        with (
            staged(self.spark, latest_df) as candidates_df,
            newer_rows(
                self.claims, candidates_df, feed.version, resolve_ties
            ) as updates_df,
        ):
            self._follow(updates_df, batch_id)
            self.claims.upsert(updates_df, batch_id)

    def run(self) -> None:
        """Run, then recompute claims affected by withdrawals. Steps are idempotent; progress is committed last."""
        super().run()
        withdrawals = self.lake.withdrawals(CLAIMS_STREAM)
        applied_withdrawals = AppendTable(
            self.folder / "withdrawals", withdrawals.columns
        )
        version = withdrawals.progress().version
        withdrawn_df = withdrawals.read()
        if version > max(applied_withdrawals.progress().position, 0):
            affected_df = filter_by_keys(self.claims.read(), withdrawn_df, "landed_at")
            remaining_df = filter_by_keys(
                self.lake.valid(CLAIMS_STREAM), affected_df, "claim_id"
            )
            self.claims.upsert(CLAIMS_STREAM.winners(remaining_df), remove=affected_df)
            self.table.replace(self._derive(self.claims.read()))
            applied_withdrawals.replace(withdrawn_df, version)


class ProviderSummary(_ClaimMonitor):
    """Maintains claim count and total amount per provider, month and status, retracting superseded versions."""

    NAME = "provider_summary"

    @property
    def table(self) -> KeyedTable:
        key_columns = {
            "provider_id": "string",
            "month_start": "date",
            "status": "string",
        }
        columns = {
            **key_columns,
            "claim_count": "bigint",
            "total_amount": MONEY_TOTAL_TYPE,
        }
        return KeyedTable(self.folder / "summary", columns, list(key_columns))

    @staticmethod
    def _contribution(claims_df: DataFrame, sign: str) -> DataFrame:
        return claims_df.selectExpr(
            "provider_id",
            "trunc(claim_date, 'month') AS month_start",
            "status",
            f"{sign}1 AS claim_count",
            f"{sign}amount AS total_amount",
        )

    def _sums(self, contributions_df: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in ("claim_count", "total_amount")}
        return aggregate(contributions_df, self.table.key, **sum_exprs)

    def _derive(self, claims_df: DataFrame) -> DataFrame:
        return self._sums(self._contribution(claims_df, "+"))

    def _follow(self, updates_df: DataFrame, batch_id: int) -> None:
        """Apply deltas to the stored totals of affected groups, and delete groups that become empty."""
        table = self.table
        superseded_df = self.claims.read().join(updates_df, "claim_id", "left_semi")
        deltas_df = self._contribution(updates_df, "+").union(
            self._contribution(superseded_df, "-")
        )
        with staged(self.spark, self._sums(deltas_df)) as net_deltas_df:
            totals_df = self._sums(
                filter_by_keys(table.read(), net_deltas_df, *table.key).unionByName(
                    net_deltas_df
                )
            )
            table.upsert(
                totals_df.filter("claim_count > 0"),
                batch_id,
                remove=net_deltas_df.filter("claim_count < 0"),
            )


class StalledClaims(_ClaimMonitor):
    """Maintains a worklist of open claims with no event in the 30 days up to the latest delivery."""

    NAME = "stalled_claims"
    IDLE_HOURS = 720
    OPEN_STATUSES = ("SUBMITTED", "PENDING")

    @property
    def table(self) -> KeyedTable:
        """The open claims. Idle time changes with each arrival, so it is computed on read."""
        columns = CLAIMS_STREAM.types(
            "claim_id", "provider_id", "status", "amount", "event_timestamp"
        )
        return BucketedTable(self.folder / "worklist", columns, ["claim_id"])

    @property
    def arrivals(self) -> AppendTable:
        """The latest arrival time in each micro-batch. Rejected lines also advance the as-of time."""
        return AppendTable(self.folder / "arrivals", CLAIMS_STREAM.types("landed_at"))

    @property
    def tables(self) -> list[AppendTable | KeyedTable]:
        return [*super().tables, self.arrivals]

    def _derive(self, claims_df: DataFrame) -> DataFrame:
        return claims_df.filter(f"status IN {self.OPEN_STATUSES}")

    def _follow(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self._derive(updates_df), batch_id, remove=updates_df)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        self.arrivals.append(df.selectExpr("max(landed_at) AS landed_at"), batch_id)
        super().apply(df, batch_id)

    def result(self) -> DataFrame:
        as_of_time = self.arrivals.read().select(F.max("landed_at")).scalar()
        idle_hours = hours_between("event_timestamp", "clock")
        stalled_df = (
            self.table.read()
            .withColumn("clock", as_of_time)
            .filter(f"{idle_hours} > {self.IDLE_HOURS}")
        )
        return stalled_df.selectExpr(
            *self.table.columns, f"int(floor({idle_hours} / 24)) AS idle_days"
        )
