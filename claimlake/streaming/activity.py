"""Event volume monitors: daily counts, weekly provider windows and member sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.feeds import CLAIMS_STREAM
from claimlake.functions import MONEY_TOTAL_TYPE, money_sum
from claimlake.functions.clock import time_bucket, utc_date, utc_midnight
from claimlake.operators import aggregate
from claimlake.operators.episodes import with_episode_start
from claimlake.operators.joins import lookup, filter_by_keys
from claimlake.operators.rules import all_rules_pass_expr
from claimlake.sources.scratch import staged
from claimlake.sources.tables import AppendTable, KeyedTable
from claimlake.streaming.runs import (
    Monitor,
    deduplicate_stream,
    append_new_rows,
    write_micro_batch,
    week_of,
    nearby_weeks_filter,
)


class DailyQuality(Monitor):
    """Tracks the line count, rejected count and total valid amount per event date."""

    NAME = "daily_quality"

    @property
    def table(self) -> KeyedTable:
        count_columns = {"line_count": "bigint", "rejected_count": "bigint"}
        columns = {
            "event_day": "date",
            **count_columns,
            "valid_amount": MONEY_TOTAL_TYPE,
        }
        return KeyedTable(self.folder / "days", columns, ["event_day"])

    def select(self) -> DataFrame:
        conformed_df = CLAIMS_STREAM.conform(self._lines())
        return aggregate(
            conformed_df.selectExpr(
                "*", f"{all_rules_pass_expr(CLAIMS_STREAM.rules)} AS is_valid"
            ),
            [f"{utc_date('event_timestamp')} AS event_day"],
            line_count="count(*)",
            rejected_count="count_if(NOT is_valid)",
            valid_amount=money_sum("amount", where="is_valid"),
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        write_micro_batch(self.table, df, batch_id)


class ProviderVelocity(Monitor):
    """Detects 7-day sliding windows in which a provider sent at least `MIN_EVENTS` events."""

    NAME = "provider_velocity"
    MIN_EVENTS = 5

    _SUMS = {"event_count": "bigint", "total_amount": MONEY_TOTAL_TYPE}

    @property
    def table(self) -> KeyedTable:
        window_columns = {
            "provider_id": "string",
            "window_start": "timestamp",
            "window_end": "timestamp",
        }
        return KeyedTable(
            self.folder / "bursts",
            {**window_columns, **self._SUMS},
            ["provider_id", "window_start"],
        )

    @property
    def days(self) -> AppendTable:
        """Daily provider totals per micro-batch, kept because a late event may bring a window to the threshold."""
        columns = {
            "provider_id": "string",
            "day": "date",
            "week": "bigint",
            **self._SUMS,
        }
        return AppendTable(self.folder / "days", columns)

    @property
    def tables(self) -> list[AppendTable | KeyedTable]:
        return [self.table, self.days]

    def select(self) -> DataFrame:
        return deduplicate_stream(
            self._timed(), ("provider_id", "claim_id", "event_timestamp", "amount")
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Recompute only the windows that contain a day with new events."""
        day_keys = [
            "provider_id",
            f"{utc_date('event_timestamp')} AS day",
            week_of("event_timestamp"),
        ]
        write_micro_batch(
            self.days,
            aggregate(df, day_keys, event_count="count(*)", total_amount="sum(amount)"),
            batch_id,
        )

        new_df = self.days.last_appended()
        window_keys = ["provider_id", "opens"]
        window_starts_expr = (
            "explode(transform(sequence(0, 6), back -> day - back)) AS opens"
        )
        nearby_df = (
            self.days.read()
            .filter(nearby_weeks_filter(new_df, 1))
            .selectExpr("*", window_starts_expr)
        )
        affected_df = filter_by_keys(
            nearby_df,
            new_df.selectExpr("provider_id", window_starts_expr),
            *window_keys,
        )
        totals_df = aggregate(
            affected_df, window_keys, **{name: f"sum({name})" for name in self._SUMS}
        )
        bursts_df = totals_df.filter(f"event_count >= {self.MIN_EVENTS}").selectExpr(
            "*",
            f"{utc_midnight('opens')} AS window_start",
            f"{utc_midnight('opens + 7')} AS window_end",
        )
        self.table.upsert(bursts_df, batch_id)


class MemberSessions(Monitor):
    """Sessionizes each member's events into episodes separated by inactivity gaps."""

    NAME = "member_sessions"
    GAP_HOURS = 72

    @property
    def table(self) -> KeyedTable:
        time_columns = {"first_event": "timestamp", "last_event": "timestamp"}
        columns = {
            "member_id": "string",
            **time_columns,
            "event_count": "bigint",
            "claim_count": "bigint",
        }
        return KeyedTable(self.folder / "episodes", columns, ["member_id"])

    @property
    def events(self) -> AppendTable:
        """The full event history, kept because a late event may merge two episodes."""
        columns = CLAIMS_STREAM.types("member_id", "claim_id", "event_timestamp")
        return AppendTable(self.folder / "events", {**columns, "week": "bigint"})

    @property
    def tables(self) -> list[AppendTable | KeyedTable]:
        return [self.table, self.events]

    def select(self) -> DataFrame:
        return (
            self._timed()
            .selectExpr("*", week_of("event_timestamp"))
            .selectExpr(*self.events.columns)
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        """Recompute only the episodes that new events can affect, reading just the relevant weeks."""
        new_df = append_new_rows(self.events, df, batch_id)
        spans_df = aggregate(
            new_df,
            ["member_id"],
            opens="min(event_timestamp)",
            closes="max(event_timestamp)",
        )
        # The extra hour allows for a DST transition in the Spark session time zone.
        gap = f"INTERVAL {self.GAP_HOURS + 1} HOURS"
        within_gap = f"last_event >= opens - {gap} AND first_event <= closes + {gap}"
        with staged(
            self.spark, self.table.read().join(spans_df, "member_id")
        ) as existing_df:
            affected_df = existing_df.filter(within_gap).selectExpr(
                "member_id", "first_event", "last_event"
            )
            bounds_df = aggregate(
                spans_df.union(affected_df),
                ["member_id"],
                opens="min(opens)",
                closes="max(closes)",
            )
            weeks_expr = f"explode(sequence({time_bucket('opens', 168)}, {time_bucket('closes', 168)})) AS week"
            nearby_df = self.events.read().filter(
                nearby_weeks_filter(bounds_df.selectExpr(weeks_expr))
            )
            history_df = lookup(nearby_df, bounds_df, "member_id").filter(
                "event_timestamp BETWEEN opens AND closes"
            )
            episodes_df = aggregate(
                with_episode_start(
                    history_df, "member_id", "event_timestamp", self.GAP_HOURS
                ),
                ["member_id", "episode_start AS first_event"],
                last_event="max(event_timestamp)",
                event_count="count(*)",
                claim_count="count(DISTINCT claim_id)",
            )
            unchanged_df = existing_df.filter(f"NOT ({within_gap})").drop(
                "opens", "closes"
            )
            self.table.upsert(episodes_df.unionByName(unchanged_df), batch_id)
