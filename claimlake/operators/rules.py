"""Declarative data quality rules that split rows into valid and rejected sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimlake.functions import labels_where


@dataclass(frozen=True)
class Rule:
    """A SQL condition that valid rows must satisfy, and the error code for rows that fail it.

    `null_passes` sets the result when the condition is null, so every row either passes or fails.
    """

    code: str
    condition: str
    null_passes: bool = False

    @property
    def passes(self) -> str:
        """SQL predicate for rows that pass the rule. Never evaluates to null."""
        return f"coalesce({self.condition}, {self.null_passes})"


def not_null_rule(code: str, *columns: str) -> Rule:
    """Build a rule that requires all `columns` to be non-null."""
    return Rule(code, " AND ".join(f"{name} IS NOT NULL" for name in columns))


def all_rules_pass_expr(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate for rows that pass every rule."""
    return f"({' AND '.join(rule.passes for rule in rules)})"


def error_codes_expr(rules: Sequence[Rule]) -> str:
    """Return a SQL expression listing the codes of the rules a row fails, in rule order."""
    return labels_where({rule.code: f"NOT {rule.passes}" for rule in rules})


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(all_rules_pass_expr(rules))


def rejected(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail at least one rule, with their error codes in `errors`."""
    invalid_df = df.filter(f"NOT {all_rules_pass_expr(rules)}")
    return invalid_df.selectExpr("*", f"{error_codes_expr(rules)} AS errors")
