"""Backtests that replay historical data through each monitor in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Dataset, Lakehouse, open_dataset
from claimlake.feeds import CLAIMS_STREAM
from claimlake.sources.landing import with_origin
from claimlake.streaming.activity import DailyQuality, MemberSessions, ProviderVelocity
from claimlake.streaming.claims import ProviderSummary, StalledClaims
from claimlake.streaming.events import EventDedup, FeedMatch, FraudAlerts, LateEvents
from claimlake.streaming.runs import Monitor


def backtest(
    monitor_cls: type[Monitor], history: Dataset, num_runs: int = 2
) -> DataFrame:
    """Replay `history` through a new monitor, oldest delivery first, and return the monitor's result.

    The history is split into `num_runs` equal time intervals. The monitor stops after each one and
    resumes from its checkpoint. The replay runs in a scratch lakehouse.
    """
    lake = Lakehouse.scratch(history)
    arrival_expr = "unix_seconds(landed_at)"
    bound_exprs = (f"coalesce({agg}({arrival_expr}), 0)" for agg in ("min", "max"))
    min_ts, max_ts = history.raw(CLAIMS_STREAM).selectExpr(*bound_exprs).first()
    bucket_expr = f"greatest(1, least({num_runs}, width_bucket({arrival_expr}, {min_ts}, {max_ts + 1}, {num_runs})))"
    for run in range(1, num_runs + 1):
        for feed in monitor_cls.FEEDS:
            batch_df = history.raw(feed).filter(f"{bucket_expr} = {run}")
            lake.bronze(feed).append(with_origin(batch_df))
        monitor_cls(lake, history).run()
    return monitor_cls(lake, history).result()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid claim events, deduplicated."""
    return backtest(EventDedup, open_dataset(spark, data_dir))


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per high-risk event, enriched with member plan and provider specialty."""
    return backtest(FraudAlerts, open_dataset(spark, data_dir))


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that arrived after a newer event for the same claim."""
    return backtest(LateEvents, open_dataset(spark, data_dir))


def stream_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim versions that were sent through both feeds within a week."""
    return backtest(FeedMatch, open_dataset(spark, data_dir))


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, rejected count and total valid amount per event date."""
    return backtest(DailyQuality, open_dataset(spark, data_dir))


def stream_provider_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-day sliding windows in which a provider sent five or more events."""
    return backtest(ProviderVelocity, open_dataset(spark, data_dir))


def stream_member_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's event sessions, split on inactivity gaps of over 72 hours."""
    return backtest(MemberSessions, open_dataset(spark, data_dir))


def stream_provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of current streamed claims per provider, month and status."""
    return backtest(ProviderSummary, open_dataset(spark, data_dir))


def stream_stalled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open claims that have had no event for 30 days."""
    return backtest(StalledClaims, open_dataset(spark, data_dir))
