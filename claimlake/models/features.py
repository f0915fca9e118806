"""Feature engineering for claims: list prices, billing flags and target encodings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from claimlake.operators import aggregate
from claimlake.operators.joins import lookup
from claimlake.sources.scratch import materialize

# Models train on claims filed before this date and score those filed on or after it.
TRAINING_CUTOFF = date(2024, 9, 1)

IS_ROUND_AMOUNT = "(amount > 0 AND amount % 50 = 0)"
IS_WEEKEND_FILING = "coalesce(weekday(claim_date) >= 5, false)"
REPEATS_PROCEDURE = "(size(array_distinct(cpt_codes)) < size(cpt_codes))"

# Claims with up to this many procedures are priced in place. Larger ones are exploded and re-aggregated.
_FEW_PROCEDURES = 3


def with_list_price(claims: DataFrame, train_filter: str = "true") -> DataFrame:
    """Add `log_price`, the log of the summed typical prices of a claim's procedures.

    The rows of `claims` must be distinct. Prices are estimated from rows matching `train_filter`.
    Each amount is split evenly across the claim's procedures, and claims with fewer procedures get
    more weight. Rare procedures are shrunk towards the global price; unseen ones default to it.
    """
    lines = claims.selectExpr("*", "explode(cpt_codes) AS _code").selectExpr(
        *claims.columns, "trim(_code) AS _code"
    )
    weight = "pow(size(cpt_codes), -3)"
    code_stats = materialize(
        aggregate(
            lines.filter(f"({train_filter}) AND amount > 0"),
            ["_code"],
            _weight=f"sum({weight})",
            _total=f"sum({weight} * log1p(amount / size(cpt_codes)))",
        )
    )
    (global_mean,) = code_stats.selectExpr(
        "coalesce(sum(_total) / sum(_weight), 0)"
    ).first()
    # Sum as decimals so identical claims get exactly the same price regardless of row order.
    smoothed_price, default_price = (
        f"CAST(exp({log_price}) AS decimal(24,4))"
        for log_price in (
            f"(_total + {global_mean!r}D / 2) / (_weight + 0.5)",
            f"{global_mean!r}D",
        )
    )
    prices = code_stats.selectExpr("_code", f"{smoothed_price} AS _price")
    priced_lines = lookup(
        lines.filter(f"size(cpt_codes) > {_FEW_PROCEDURES}"), prices, "_code"
    )
    long_claims = aggregate(
        priced_lines,
        claims.columns,
        log_price=f"ln(sum(coalesce(_price, {default_price})))",
    )

    short_claims = claims.filter(
        f"size(cpt_codes) BETWEEN 1 AND {_FEW_PROCEDURES}"
    ).selectExpr("*", "0 AS _sum")
    for i in range(_FEW_PROCEDURES):
        short_claims = lookup(
            short_claims.selectExpr("*", f"trim(get(cpt_codes, {i})) AS _code"),
            prices,
            "_code",
        ).selectExpr(
            *claims.columns,
            f"_sum + if({i} < size(cpt_codes), coalesce(_price, {default_price}), 0) AS _sum",
        )
    return short_claims.selectExpr(
        *claims.columns, "ln(_sum) AS log_price"
    ).unionByName(long_claims)


def with_markup(claims: DataFrame, train_filter: str = "true") -> DataFrame:
    """Add `markup`, the log ratio of a claim's amount to its list price."""
    priced = with_list_price(claims, train_filter)
    return priced.selectExpr(*claims.columns, "log1p(amount) - log_price AS markup")


def with_peer_means(
    df: DataFrame,
    group_col: str,
    value_exprs: Mapping[str, str],
    caution: float,
    among: DataFrame,
) -> DataFrame:
    """Add the smoothed leave-one-out mean of each named expression, grouped by `group_col`.

    Nulls are ignored, which is how held-out rows are excluded. Leaving out a row's own value
    prevents target leakage. `caution` is the smoothing pseudo-count: means are shrunk towards 0 as
    if every group had that many extra rows, and an unseen group gets 0. `among` holds the same
    rows as `df` in a form that is cheaper to read.

    Group statistics are materialized first so Spark can broadcast them when they are small,
    instead of shuffling `df` on a low-cardinality column.
    """
    totals = {f"_sum_{name}": f"sum({value})" for name, value in value_exprs.items()}
    counts = {
        f"_count_{name}": f"count({value})" for name, value in value_exprs.items()
    }
    group_stats = materialize(aggregate(among, [group_col], **totals, **counts))
    mean_exprs = (
        f"""(coalesce(_sum_{name}, 0) - coalesce({value}, 0))
            / (_count_{name} - int(({value}) IS NOT NULL) + {caution}D) AS {name}"""
        for name, value in value_exprs.items()
    )
    return lookup(df, group_stats, group_col, null_safe=True).selectExpr(
        *df.columns, *mean_exprs
    )


def with_target_encodings(
    df: DataFrame, target: str, smoothing: Mapping[str, float]
) -> DataFrame:
    """Add `<column>_record`, a leave-one-out target encoding centred on the global mean of `target`.

    `smoothing` maps each column to encode to its pseudo-count.
    """
    (global_mean,) = df.selectExpr(f"coalesce(avg({target}), 0)").first()
    centred_target = f"({target}) - {global_mean!r}D"
    encoded = df
    for column, pseudo_count in smoothing.items():
        encoded = with_peer_means(
            encoded,
            column,
            {f"{column}_record": centred_target},
            pseudo_count,
            among=df,
        )
    return encoded


def with_repeat_visits(claims: DataFrame, among: DataFrame) -> DataFrame:
    """Add `billed_again`: whether `among` has multiple claims for the member, provider and service date."""
    visit_keys = ["member_id", "provider_id", "service_date"]
    duplicate_visits = aggregate(among, visit_keys, _again="count(*) > 1").filter(
        "_again"
    )
    flagged = lookup(claims, duplicate_visits, *visit_keys)
    return flagged.selectExpr(*claims.columns, "_again IS NOT NULL AS billed_again")
