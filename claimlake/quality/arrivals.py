"""Freshness, volume and JSON schema drift checks for feed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import open_dataset
from claimlake.feeds import CLAIM_FEEDS, CLAIMS_STREAM, PROVIDERS, Feed
from claimlake.feeds.claims import EVENT_FIELDS
from claimlake.feeds.providers import DIRECTORY_FIELDS
from claimlake.functions.clock import hours_between, utc_date, utc_month
from claimlake.functions.parsing import json_field_types
from claimlake.operators import aggregate, union_all


def feed_freshness(
    spark: SparkSession, data_dir: str, overdue_hours: int = 24
) -> DataFrame:
    """Report the delay from version timestamp to landing, per claim feed and arrival month."""
    dataset = open_dataset(spark, data_dir)
    delays_df = union_all(
        dataset.conformed(feed).selectExpr(
            f"'{feed.name}' AS feed",
            f"{utc_month('landed_at')} AS month_start",
            f"{hours_between(feed.version, 'landed_at')} AS delay",
        )
        for feed in CLAIM_FEEDS
    )
    return aggregate(
        delays_df,
        ["feed", "month_start"],
        row_count="count(*)",
        undated_rows="count_if(delay IS NULL)",
        overdue_rows=f"count_if(delay > {overdue_hours})",
        mean_delay_hours="avg(delay)",
        max_delay_hours="max(delay)",
    )


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each top-level field and type in the JSON feeds, with when it was first and last seen.

    This surfaces new, misspelled and wrongly typed fields that a fixed schema hides. Lines that are
    not JSON objects are reported as `malformed`. Lines are pre-aggregated by schema before their
    fields are exploded.
    """
    dataset = open_dataset(spark, data_dir)
    deduplicated_fields_expr = """filter(fields, (field, i) ->
        array_position(reverse(fields.field_name), field.field_name) = size(fields) - i)"""
    malformed_expr = (
        "array(struct(string(NULL) AS field_name, 'malformed' AS json_type))"
    )

    def detect_drift(feed: Feed, declared_fields: tuple[str, ...]) -> DataFrame:
        schemas_df = aggregate(
            dataset.raw(feed).selectExpr(
                f"{json_field_types('raw_json')} AS fields", "landed_at"
            ),
            ["fields"],
            lines="count(*)",
            earliest="min(landed_at)",
            latest="max(landed_at)",
        )
        return aggregate(
            schemas_df.selectExpr(
                "*", f"inline(coalesce({deduplicated_fields_expr}, {malformed_expr}))"
            ),
            [f"'{feed.name}' AS feed", "field_name", "json_type"],
            line_count="sum(lines)",
            first_landed_at="min(earliest)",
            last_landed_at="max(latest)",
            declared=f"coalesce(field_name IN {declared_fields}, false)",
        )

    return detect_drift(CLAIMS_STREAM, tuple(EVENT_FIELDS)).union(
        detect_drift(PROVIDERS, tuple(DIRECTORY_FIELDS))
    )


def delivery_volume_check(
    spark: SparkSession, data_dir: str, lookback: int = 8, tolerance: float = 2.0
) -> DataFrame:
    """Compare each claim delivery's row count with the trailing average for the same weekday.

    A delivery that deviates by more than a factor of `tolerance`, such as a re-export or truncated
    transfer, is flagged SURPLUS or SHORT and may need to be withdrawn. The window runs over one row
    per delivery.
    """
    dataset = open_dataset(spark, data_dir)
    deliveries_df = union_all(
        aggregate(
            dataset.raw(feed),
            [f"'{feed.name}' AS feed", "landed_at"],
            row_count="count(*)",
        )
        for feed in CLAIM_FEEDS
    )
    trailing_avg_expr = f"""avg(row_count) OVER (
        PARTITION BY feed, weekday({utc_date("landed_at")}) ORDER BY landed_at
        ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING
    )"""
    finding_expr = f"""CASE
        WHEN row_count > usual_rows * {tolerance} THEN 'SURPLUS'
        WHEN row_count < usual_rows / {tolerance} THEN 'SHORT'
    END"""
    baseline_df = deliveries_df.selectExpr("*", f"{trailing_avg_expr} AS usual_rows")
    return baseline_df.selectExpr("*", f"{finding_expr} AS finding")
