"""Event sessionization and time-range joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.functions.clock import hours_between, time_bucket
from claimlake.operators import aggregate
from claimlake.operators.joins import lookup, many_to_many_join


def with_episode_start(
    events: DataFrame, key: str, time_col: str, gap_hours: int
) -> DataFrame:
    """Sessionize events per key, adding `episode_start`. A gap over `gap_hours` starts a new episode.

    Events in the same `gap_hours` time bucket always share an episode, so the window runs over
    buckets instead of events. Its size is bounded by the time range, even for a hot key.
    """
    bucketed = events.selectExpr("*", f"{time_bucket(time_col, gap_hours)} AS _slot")
    window = f"PARTITION BY {key} ORDER BY _slot"
    gap = hours_between(f"lag(_last) OVER ({window})", "_first")
    episode_starts = (
        aggregate(
            bucketed,
            [key, "_slot"],
            _first=f"min({time_col})",
            _last=f"max({time_col})",
        )
        .selectExpr("*", f"if({gap} <= {gap_hours}, NULL, _first) AS _opens")
        .selectExpr(key, "_slot", f"max(_opens) OVER ({window}) AS episode_start")
    )
    return lookup(bucketed, episode_starts, key, "_slot").drop("_slot")


def join_within(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    hours: int,
) -> DataFrame:
    """Join rows on `key` whose timestamps are at most `hours` apart, in either direction.

    Each row is compared only with its own and the two adjacent time buckets, avoiding a cross
    product per key.
    """
    bucket = time_bucket(left_time, hours)
    left_exploded = left.selectExpr(
        "*", f"explode(sequence({bucket} - 1, {bucket} + 1)) AS _slot"
    )
    right_bucketed = right.selectExpr("*", f"{time_bucket(right_time, hours)} AS _slot")
    pairs = many_to_many_join(left_exploded, right_bucketed, key, "_slot").drop("_slot")
    return pairs.filter(f"abs({hours_between(left_time, right_time)}) <= {hours}")
