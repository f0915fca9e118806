"""Validation failure metrics and row count reconciliation for delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import open_dataset
from claimlake.feeds import CLAIM_FEEDS, FEEDS, Feed
from claimlake.functions import money_sum
from claimlake.operators import aggregate, union_all


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule, per feed."""
    dataset = open_dataset(spark, data_dir)

    def count_failures(feed: Feed) -> DataFrame:
        rules = feed.rules_on(dataset.as_of)
        codes = [rule.code for rule in rules]
        failure_flags_df = dataset.conformed(feed).selectExpr(
            *(f"int(NOT {rule.passes}) AS {rule.code}" for rule in rules)
        )
        single_failure_expr = f"{' + '.join(codes)} = 1"
        counts_expr = ", ".join(
            f"('{code}', count_if({code} = 1), count_if({code} = 1 AND {single_failure_expr}))"
            for code in codes
        )
        return failure_flags_df.selectExpr(
            f"'{feed.name}' AS feed",
            "count(*) AS checked_rows",
            f"inline(array({counts_expr})) AS (error_code, failed_rows, sole_cause_rows)",
        )

    return union_all(count_failures(feed) for feed in FEEDS).selectExpr(
        "feed",
        "error_code",
        "checked_rows",
        "failed_rows",
        "sole_cause_rows",
        "try_divide(failed_rows, checked_rows) AS failure_rate",
    )


def file_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each claim file's row count into quarantined, superseded and current rows."""
    dataset = open_dataset(spark, data_dir)

    def get_audit_inputs(feed: Feed) -> list[DataFrame]:
        file_columns = [f"'{feed.name}' AS feed", "source_file"]
        current_df = dataset.current(feed, "source_file", "amount")
        return [
            dataset.raw(feed).selectExpr(*file_columns, "landed_at"),
            dataset.rejected(feed).selectExpr(*file_columns, "true AS is_rejected"),
            current_df.selectExpr(*file_columns, "true AS is_current", "amount"),
        ]

    return aggregate(
        union_all(df for feed in CLAIM_FEEDS for df in get_audit_inputs(feed)),
        ["feed", "source_file"],
        first_landed_at="min(landed_at)",
        raw_rows="count(landed_at)",
        quarantined_rows="count(is_rejected)",
        superseded_rows="count(landed_at) - count(is_rejected) - count(is_current)",
        current_rows="count(is_current)",
        current_amount=money_sum("amount"),
    )


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims that are missing (NEVER_LOADED) or outdated (STALE) in silver due to rejected rows."""
    dataset = open_dataset(spark, data_dir)

    def get_backlog(feed: Feed) -> DataFrame:
        # collect_set stays small: a claim has few distinct error lists regardless of its row count.
        rejections_df = aggregate(
            dataset.rejected(feed).filter("claim_id IS NOT NULL"),
            ["claim_id"],
            newest=f"max({feed.version})",
            rejected_rows="count(*)",
            first_landed_at="min(landed_at)",
            errors="sort_array(array_distinct(flatten(collect_set(errors))))",
        )
        loaded_df = dataset.current(feed, "claim_id", feed.version).selectExpr(
            "*", "true AS is_loaded"
        )
        problem_expr = f"""CASE
            WHEN is_loaded IS NULL THEN 'NEVER_LOADED'
            WHEN coalesce(newest > {feed.version}, newest IS NOT NULL) THEN 'STALE'
        END"""
        return rejections_df.join(loaded_df, "claim_id", "left").selectExpr(
            f"'{feed.name}' AS feed",
            "claim_id",
            f"{problem_expr} AS problem",
            "rejected_rows",
            "first_landed_at",
            "errors",
        )

    return union_all(get_backlog(feed) for feed in CLAIM_FEEDS).filter(
        "problem IS NOT NULL"
    )
