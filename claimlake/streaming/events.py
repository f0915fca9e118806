"""Streaming monitors that write event-level results to append-only tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.feeds import CLAIM_FEEDS, CLAIMS_BATCH, CLAIMS_STREAM, MEMBERS, PROVIDERS
from claimlake.feeds.claims import EVENT_COLUMNS
from claimlake.functions import MONEY_TYPE
from claimlake.functions.risk import FRAUD_SCORE, IS_HIGH_RISK
from claimlake.operators import aggregate, union_all
from claimlake.operators.episodes import join_within
from claimlake.operators.joins import lookup, filter_by_keys
from claimlake.sources.scratch import staged
from claimlake.sources.tables import AppendTable
from claimlake.streaming.runs import (
    Monitor,
    deduplicate_stream,
    append_new_rows,
    write_micro_batch,
    week_of,
    nearby_weeks_filter,
)


class EventDedup(Monitor):
    """Deduplicates valid events, no matter how often or how late duplicates arrive."""

    NAME = "event_dedup"

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.folder / "events", EVENT_COLUMNS)

    def select(self) -> DataFrame:
        return deduplicate_stream(self._valid(), EVENT_COLUMNS)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        write_micro_batch(self.table, rows, batch_id)


class FraudAlerts(Monitor):
    """Emits one alert per high-risk event, enriched with the plan and specialty as of processing time."""

    NAME = "fraud_alerts"
    EVENT = (
        "claim_id",
        "event_timestamp",
        "member_id",
        "provider_id",
        "amount",
        "status",
    )

    @property
    def table(self) -> AppendTable:
        extra_columns = {
            "fraud_score": "decimal(1,1)",
            "plan_type": "string",
            "specialty": "string",
        }
        return AppendTable(
            self.folder / "alerts",
            {**CLAIMS_STREAM.types(*self.EVENT), **extra_columns},
        )

    def select(self) -> DataFrame:
        return deduplicate_stream(self._valid().filter(IS_HIGH_RISK), self.EVENT)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        plans = self.parties.current(MEMBERS, "member_id", "plan_type")
        specialties = self.parties.current(PROVIDERS, "provider_id", "specialty")
        with staged(self.spark, rows) as events:
            alerts = lookup(
                lookup(events, plans, "member_id"), specialties, "provider_id"
            )
            self.table.append(
                alerts.selectExpr("*", f"{FRAUD_SCORE} AS fraud_score"), batch_id
            )


class LateEvents(Monitor):
    """Reports out-of-order events: those delivered after a newer event for the same claim."""

    NAME = "late_events"
    EVENT = ("claim_id", "event_timestamp", "landed_at")

    @property
    def table(self) -> AppendTable:
        extra_columns = {"copies": "bigint", "newest_known": "timestamp"}
        return AppendTable(
            self.folder / "late", {**CLAIMS_STREAM.types(*self.EVENT), **extra_columns}
        )

    @property
    def newest(self) -> AppendTable:
        """The latest event timestamp per claim and delivery."""
        return AppendTable(
            self.folder / "newest",
            {**CLAIMS_STREAM.types(*self.EVENT), "week": "bigint"},
        )

    @property
    def tables(self) -> list[AppendTable]:
        return [self.table, self.newest]

    def select(self) -> DataFrame:
        return self._timed().selectExpr(*self.EVENT)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Append the late events in a micro-batch.

        An event is only late relative to a newer one, so history before the batch's earliest week is skipped.
        """
        delivery_keys = ["claim_id", "landed_at"]
        preceding_window = """PARTITION BY claim_id ORDER BY landed_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""

        def get_latest_per_delivery(events: DataFrame) -> DataFrame:
            return aggregate(
                events, delivery_keys, event_timestamp="max(event_timestamp)"
            )

        with staged(
            self.spark, aggregate(rows, self.EVENT, copies="count(*)")
        ) as events:
            self.newest.append(
                get_latest_per_delivery(events).selectExpr(
                    "*", week_of("event_timestamp")
                ),
                batch_id,
            )
            (min_week,) = events.selectExpr(week_of("min(event_timestamp)")).first()
            recent_history = self.newest.read().filter(F.col("week") >= min_week)
            prior_latest = get_latest_per_delivery(
                filter_by_keys(recent_history, events, "claim_id")
            ).selectExpr(
                *delivery_keys,
                f"max(event_timestamp) OVER ({preceding_window}) AS newest_known",
            )
            late_events = lookup(events, prior_latest, *delivery_keys).filter(
                "event_timestamp < newest_known"
            )
            self.table.append(late_events, batch_id)

    def result(self) -> DataFrame:
        """Return late events with their counts summed, since one delivery's files may span several runs."""
        return aggregate(
            self.table.read(),
            self.EVENT,
            copies="sum(copies)",
            newest_known="max(newest_known)",
        )


class FeedMatch(Monitor):
    """Matches batch and stream versions of a claim whose timestamps are within a week of each other."""

    NAME = "feed_match"
    FEEDS = CLAIM_FEEDS
    HOURS = 168

    @property
    def table(self) -> AppendTable:
        timestamp_columns = {feed.version: "timestamp" for feed in CLAIM_FEEDS}
        columns = {
            "claim_id": "string",
            **timestamp_columns,
            "batch_amount": MONEY_TYPE,
            "stream_amount": MONEY_TYPE,
        }
        return AppendTable(self.folder / "matches", columns)

    @property
    def versions(self) -> AppendTable:
        """Every claim version from either feed, with the ID of the micro-batch that ingested it."""
        columns = {
            "feed": "string",
            "claim_id": "string",
            "sent_at": "timestamp",
            "amount": MONEY_TYPE,
        }
        return AppendTable(
            self.folder / "versions", {**columns, "week": "bigint", "batch": "bigint"}
        )

    @property
    def tables(self) -> list[AppendTable]:
        return [self.table, self.versions]

    def select(self) -> DataFrame:
        return union_all(
            self._timed(feed).selectExpr(
                f"'{feed.name}' AS feed",
                "claim_id",
                f"{feed.version} AS sent_at",
                "amount",
            )
            for feed in CLAIM_FEEDS
        ).selectExpr("*", week_of("sent_at"))

    def _pairs(self, batch_side: DataFrame, stream_side: DataFrame) -> DataFrame:
        batch_claims = batch_side.filter(f"feed = '{CLAIMS_BATCH.name}'").selectExpr(
            "claim_id", "sent_at AS ingest_timestamp", "amount AS batch_amount"
        )
        stream_claims = stream_side.filter(f"feed = '{CLAIMS_STREAM.name}'").selectExpr(
            "claim_id", "sent_at AS event_timestamp", "amount AS stream_amount"
        )
        timestamp_columns = CLAIMS_BATCH.version, CLAIMS_STREAM.version
        return join_within(
            batch_claims, stream_claims, "claim_id", *timestamp_columns, self.HOURS
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Append each match in the micro-batch where its second side arrives."""
        new_versions = append_new_rows(self.versions, rows, batch_id)
        nearby_versions = self.versions.read().filter(
            nearby_weeks_filter(new_versions, math.ceil(self.HOURS / 168))
        )
        candidates = filter_by_keys(nearby_versions, new_versions, "claim_id")
        matches = self._pairs(new_versions, candidates).union(
            self._pairs(candidates.filter(f"batch < {batch_id}"), new_versions)
        )
        self.table.append(matches, batch_id)
