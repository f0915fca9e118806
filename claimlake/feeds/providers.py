"""Provider directory feed, delivered as nested JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.feeds.feed import Feed
from claimlake.functions.parsing import (
    json_entry_is_string,
    matches,
    parse_date,
    parse_json_object,
)
from claimlake.operators.rules import Rule, not_null_rule
from claimlake.sources.landing import LINEAGE_COLUMNS, ORIGIN_COLUMNS, JsonLines
from claimlake.sources.tables import to_ddl

# Schema for parsing a directory record. Locations are parsed individually afterwards, so that an
# element of the wrong type does not affect the rest of the record.
DIRECTORY_FIELDS = {
    "ProviderID": "string",
    "Name": "string",
    "Specialties": "array<string>",
    "Locations": "array<string>",
    "IsActive": "boolean",
    "TIN": "string",
    "LastVerified": "string",
}

# A tax id is nine digits.
TIN_PATTERN = "[0-9]{9}"


def _flatten_directory(raw: DataFrame) -> DataFrame:
    """Explode each record to one row per specialty and location. An empty array yields one null."""
    entry_expr = parse_json_object("raw_json", to_ddl(DIRECTORY_FIELDS))
    location_expr = f"if({json_entry_is_string('raw_json', 'Locations', 'location_pos')}, NULL, place)"
    return (
        raw.selectExpr("*", f"explode(array({entry_expr})) AS entry")
        .selectExpr("*", "posexplode_outer(entry.Locations) AS (location_pos, place)")
        .selectExpr(
            "*",
            f"json_tuple({location_expr}, 'Address', 'City', 'State') AS (address, city, state)",
        )
        .selectExpr(
            "entry.ProviderID AS provider_id",
            "entry.Name AS name",
            "posexplode_outer(entry.Specialties) AS (specialty_pos, specialty)",
            "location_pos",
            "address",
            "city",
            "state",
            "entry.IsActive AS is_active",
            "entry.TIN AS tin",
            f"{parse_date('entry.LastVerified')} AS last_verified",
            *LINEAGE_COLUMNS,
            *ORIGIN_COLUMNS,
            "raw_json",
        )
    )


PROVIDERS = Feed(
    name="providers",
    source=JsonLines(),
    raw_columns={"raw_json": "string", **LINEAGE_COLUMNS},
    prepare=_flatten_directory,
    columns={
        "provider_id": "string",
        "name": "string",
        "specialty": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "is_active": "boolean",
        "tin": "string",
        "last_verified": "date",
        **LINEAGE_COLUMNS,
    },
    rules=(
        not_null_rule("MISSING_PROVIDERID", "provider_id"),
        not_null_rule("MISSING_NAME", "name"),
        Rule("INVALID_TIN", matches("tin", TIN_PATTERN), null_passes=True),
        not_null_rule("MISSING_SPECIALTY", "specialty"),
        not_null_rule("INCOMPLETE_LOCATION", "address", "city", "state"),
    ),
    key="provider_id",
    precedence=(
        "last_verified DESC NULLS LAST",
        "landed_at DESC",
        "specialty_pos",
        "location_pos",
    ),
    ties=(
        "name",
        "specialty",
        "address",
        "city",
        "state",
        "is_active",
        "tin",
        "source_file",
    ),
    evidence={"specialty_pos": "int", "location_pos": "int", "raw_json": "string"},
    required=("provider_id",),
)
