"""Diagnosis code reference feed, delivered as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.feeds.feed import Feed
from claimlake.functions.parsing import matches
from claimlake.operators.rules import Rule
from claimlake.sources.landing import LINEAGE_COLUMNS, ORIGIN_COLUMNS, Csv

# ICD-10 code format. Chapter U is reserved.
CODE_PATTERN = r"[A-TV-Z][0-9][A-Z0-9](\.[A-Z0-9]{1,4})?"

_COLUMNS = {"code": "string", "description": "string", **LINEAGE_COLUMNS}


def _normalise(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "upper(trim(code)) AS code",
        "trim(description) AS description",
        *LINEAGE_COLUMNS,
        *ORIGIN_COLUMNS,
    )


DIAGNOSES = Feed(
    name="diagnosis_ref",
    source=Csv({"Code": "code", "Description": "description"}),
    raw_columns=_COLUMNS,
    prepare=_normalise,
    columns=_COLUMNS,
    rules=(
        Rule("INVALID_CODE_PATTERN", matches("code", CODE_PATTERN)),
        Rule("MISSING_DESCRIPTION", "description != ''"),
    ),
    key="code",
    precedence=("landed_at DESC",),
    ties=("description", "source_file"),
)
