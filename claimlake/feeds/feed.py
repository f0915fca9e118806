"""The feed specification shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame

from claimlake.functions.clock import date_literal, now
from claimlake.operators.rules import Rule, filter_valid_rows, rejected
from claimlake.operators.versions import latest_per_key
from claimlake.sources.landing import (
    ORIGIN_COLUMNS,
    Csv,
    JsonLines,
    Snapshots,
    with_origin,
)
from claimlake.sources.tables import Columns

AS_OF = ":as_of"


@dataclass(frozen=True, eq=False)
class Feed:
    """Specification of a feed, from which its tables and refresh logic are derived.

    Attributes:
        name: The name of its landing folder and of its table in every layer.
        source: The source format.
        raw_columns: The raw schema, including lineage columns.
        prepare: Splits raw rows into normalised fields, preserving all rows and `ORIGIN_COLUMNS`.
        columns: The silver schema.
        rules: Validation rules for conformed rows. `AS_OF` is a placeholder for the validation date.
        key: The column that identifies a record.
        precedence: The sort order for deduplication. The first version of each record is kept.
        ties: Tie-breaker columns, sorted ascending after `precedence`.
        typing: Maps column names to the expressions that parse them from prepared strings.
        evidence: Columns kept in quarantine only. `raw_x` is the string that `x` was parsed from.
        masks: Expressions that mask personal data in quarantine.
        required: Columns that must not be null in silver.
        version: The version timestamp column of an upserted feed. Other feeds are fully rebuilt.
    """

    name: str
    source: Csv | JsonLines | Snapshots
    raw_columns: Columns
    prepare: Callable[[DataFrame], DataFrame]
    columns: Columns
    rules: Sequence[Rule]
    key: str
    precedence: Sequence[str]
    ties: Sequence[str]
    typing: Mapping[str, str] = field(default_factory=dict)
    evidence: Columns = field(default_factory=dict)
    masks: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = ()
    version: str | None = None

    @property
    def rejected_columns(self) -> Columns:
        """The schema of rejected rows."""
        return {**self.columns, **self.evidence, "errors": "array<string>"}

    def with_multiline(self) -> Feed:
        """Return a copy that allows multiline quoted CSV fields. Non-CSV feeds are returned as is."""
        is_csv = isinstance(self.source, Csv)
        return (
            replace(self, source=replace(self.source, multiline=True))
            if is_csv
            else self
        )

    def types(self, *names: str) -> Columns:
        """Return the named silver columns with their types."""
        return {name: self.columns[name] for name in names}

    def rules_on(self, as_of: date | None = None) -> list[Rule]:
        """Return the rules with `AS_OF` bound to the given date, which defaults to today."""
        as_of_sql = date_literal(as_of or now().date())
        return [
            replace(rule, condition=rule.condition.replace(AS_OF, as_of_sql))
            for rule in self.rules
        ]

    def _typed(self, columns: Iterable[str]) -> list[str]:
        return [f"{self.typing.get(name, name)} AS {name}" for name in columns]

    def with_types(self, prepared_df: DataFrame) -> DataFrame:
        """Add the typed columns parsed from the prepared strings."""
        return prepared_df.selectExpr("*", *self._typed(self.typing))

    def conform(self, raw_df: DataFrame) -> DataFrame:
        """Parse raw rows into typed `columns` and their `evidence`. Unparseable values become null."""
        return self.with_types(self.prepare(with_origin(raw_df)))

    def passing(self, conformed_df: DataFrame, as_of: date | None = None) -> DataFrame:
        """Return the conformed rows that pass every rule."""
        return filter_valid_rows(conformed_df, self.rules_on(as_of))

    def failing(self, conformed_df: DataFrame, as_of: date | None = None) -> DataFrame:
        """Return the rows that fail any rule, with their `errors`. Rules run before masking."""
        masked_exprs = (
            f"{self.masks.get(name, name)} AS {name}" for name in self.rejected_columns
        )
        return rejected(conformed_df, self.rules_on(as_of)).selectExpr(
            *masked_exprs, *ORIGIN_COLUMNS
        )

    def valid(self, raw_df: DataFrame, as_of: date | None = None) -> DataFrame:
        """Conform raw rows and drop those that fail validation."""
        return self.passing(self.conform(raw_df), as_of)

    def _tie_break(self, columns: Sequence[str]) -> list[str]:
        """Return the tie-breaker sort expressions that can affect `columns`.

        Trailing unselected columns, such as long notes, are pruned to avoid reading and shuffling them.
        """
        unselected = {*self.columns, *ORIGIN_COLUMNS} - set(columns)
        tie_breakers = [*self.ties, *ORIGIN_COLUMNS]
        while tie_breakers and tie_breakers[-1].removeprefix("raw_") in unselected | {
            self.version
        }:
            tie_breakers.pop()
        return [f"{name} NULLS LAST" for name in tie_breakers]

    def winners(
        self, df: DataFrame, columns: Sequence[str] = (), within: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate conformed rows by key and the `within` columns, keeping the top-ranked row.

        Ties are broken on the raw strings, so only those are shuffled and casts are applied afterwards.
        """
        columns = list(columns or self.columns)
        order = [*self.precedence, *self._tie_break(columns)]
        return latest_per_key(df, [self.key, *within], order).selectExpr(
            *self._typed(columns)
        )

    def silver_rows(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate rows, retaining origin columns. Among exact duplicates, keep the first ingested."""
        return self.winners(valid_df, [*self.columns, *ORIGIN_COLUMNS])

    def silver_rows_of_lines(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate like `silver_rows`, for a feed with one record per line.

        The raw line is a tie-breaker and must be shuffled, so its fields are re-parsed, not shuffled.
        """
        columns = [*self.columns, *ORIGIN_COLUMNS]
        latest_df = latest_per_key(
            valid_df, [self.key], [*self.precedence, *self._tie_break(columns)]
        )
        return self.conform(
            latest_df.selectExpr(self.key, *self.raw_columns, *ORIGIN_COLUMNS)
        ).selectExpr(*columns)

    def latest(self, raw_df: DataFrame, as_of: date | None = None) -> DataFrame:
        """Derive silver rows from raw rows. A newer rejected row never supersedes a valid one."""
        return self.silver_rows(self.valid(raw_df, as_of))
