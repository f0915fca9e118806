"""Daily claim volume forecast, used as a baseline for detecting missing or excess deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import open_dataset
from claimlake.functions.clock import date_literal
from claimlake.operators import aggregate
from claimlake.plans.gold import current_claims

FORECAST_START = date(2024, 11, 1)

# The volume level drifts within weeks, while day-of-week seasonality is nearly constant.
_LEVEL_HALF_LIFE_WEEKS = 1.5
_SEASONALITY_HALF_LIFE_WEEKS = 26


def claim_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Return the forecast and actual daily claim counts for `days` days from `start`.

    The forecast is the exponentially smoothed weekly volume before `start`, multiplied by each
    weekday's smoothed share. All windows run over one row per calendar day.
    """
    claims = current_claims(open_dataset(spark, data_dir), "claim_date")
    filed = claims.selectExpr(
        f"datediff(claim_date, {date_literal(start)}) AS day", "1 AS claims"
    )
    horizon = spark.range(days, numPartitions=1).selectExpr(
        "int(id) AS day", "0 AS claims"
    )
    daily_counts = aggregate(
        filed.filter(f"day < {days}").union(horizon), ["day"], claims="sum(claims)"
    )

    level_decay = 0.5 ** (1 / _LEVEL_HALF_LIFE_WEEKS)
    seasonal_decay = 0.5 ** (1 / _SEASONALITY_HALF_LIFE_WEEKS)
    # Weeks with no claims have no rows, so the weights are summed as a geometric series.
    total_weight = (
        f"(1 - pow({level_decay}D, max(age) OVER () + 1)) / {1 - level_decay}D"
    )
    weekly_level = f"sum(claims * pow({level_decay}D, age)) OVER () / ({total_weight})"
    seasonal_sum = f"sum(claims * pow({seasonal_decay}D, age))"
    weekday_share = f"try_divide({seasonal_sum} OVER (PARTITION BY pmod(day, 7)), {seasonal_sum} OVER ())"
    return (
        daily_counts.selectExpr("*", "if(day < 0, (-1 - day) div 7, NULL) AS age")
        .selectExpr(
            "*", f"coalesce({weekly_level} * {weekday_share}, 0) AS forecast_count"
        )
        .filter("day >= 0")
        .selectExpr(
            f"{date_literal(start)} + day AS claim_date",
            "claims AS actual_count",
            "forecast_count",
        )
    )
