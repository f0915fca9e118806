"""Claim feeds: weekly CSV batches and a stream of JSON events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.feeds.feed import Feed
from claimlake.functions import MONEY_TYPE
from claimlake.functions.codes import split_codes
from claimlake.functions.parsing import (
    json_money,
    parse_date,
    parse_json_object,
    parse_money,
    parse_timestamp,
)
from claimlake.operators.rules import Rule, not_null_rule
from claimlake.sources.landing import (
    LINEAGE_COLUMNS,
    ORIGIN_COLUMNS,
    JsonLines,
    StrictCsv,
)
from claimlake.sources.tables import to_ddl

# Claim lifecycle statuses.
STATUSES = ("SUBMITTED", "PENDING", "PAID", "REJECTED", "APPROVED")

# Maps claim CSV header fields to column names.
BATCH_HEADER = {
    "ClaimID": "claim_id",
    "MemberID": "member_id",
    "ProviderID": "provider_id",
    "ClaimDate": "claim_date",
    "ServiceDate": "service_date",
    "Amount": "amount",
    "Status": "status",
    "ICD10Codes": "icd10_codes",
    "CPTCodes": "cpt_codes",
    "ClaimType": "claim_type",
    "SubmissionChannel": "submission_channel",
    "Notes": "notes",
    "IngestTimestamp": "ingest_timestamp",
}

# Schema for parsing a JSON claim event.
EVENT_FIELDS = {
    "ClaimID": "string",
    "MemberID": "string",
    "ProviderID": "string",
    "ClaimDate": "string",
    "Amount": "double",
    "Status": "string",
    "ICD10Codes": "string",
    "CPTCodes": "string",
    "EventTimestamp": "string",
}

# Columns shared by both claim feeds, except that events have no service date.
CLAIM_COLUMNS = {
    "claim_id": "string",
    "member_id": "string",
    "provider_id": "string",
    "claim_date": "date",
    "service_date": "date",
    "amount": MONEY_TYPE,
    "status": "string",
    "icd10_codes": "array<string>",
    "cpt_codes": "array<string>",
}
EVENT_COLUMNS = {
    **{name: dtype for name, dtype in CLAIM_COLUMNS.items() if name != "service_date"},
    "event_timestamp": "timestamp",
}

_BATCH_CAST_EXPRS = {
    "claim_date": parse_date("raw_claim_date"),
    "service_date": parse_date("raw_service_date"),
    "amount": parse_money("raw_amount"),
    "status": "upper(raw_status)",
    "icd10_codes": split_codes("upper(raw_icd10_codes)"),
    "cpt_codes": split_codes("raw_cpt_codes"),
    "ingest_timestamp": parse_timestamp("raw_ingest_timestamp"),
}

# Unlike in batch claims, diagnosis codes in events are not uppercased.
_EVENT_CAST_EXPRS = {
    "claim_date": parse_date("raw_claim_date"),
    "status": "upper(raw_status)",
    "icd10_codes": split_codes("raw_icd10_codes"),
    "cpt_codes": split_codes("raw_cpt_codes"),
    "event_timestamp": parse_timestamp("raw_event_timestamp"),
}

# Maps each batch field to the conformed column that holds its raw value.
_BATCH_RAW_COLUMNS = {
    name: f"raw_{name}" if name in _BATCH_CAST_EXPRS else name
    for name in BATCH_HEADER.values()
}

_AMOUNT_RULE = Rule("INVALID_AMOUNT", "amount >= 0")
_DATE_RULE = Rule(
    "SERVICE_AFTER_CLAIM_DATE", "service_date <= claim_date", null_passes=True
)
_FIELD_RULES = (
    Rule("INVALID_STATUS", f"status IN {STATUSES}", null_passes=True),
    not_null_rule("MISSING_MEMBERID", "member_id"),
    not_null_rule("MISSING_PROVIDERID", "provider_id"),
    not_null_rule("MISSING_ICD10_CODES", "raw_icd10_codes"),
    not_null_rule("MISSING_CPT_CODES", "raw_cpt_codes"),
    not_null_rule("MISSING_CLAIMID", "claim_id"),
)


def _extract_batch_fields(raw: DataFrame) -> DataFrame:
    field_exprs = (
        f"nullif({name}, '') AS {raw_column}"
        for name, raw_column in _BATCH_RAW_COLUMNS.items()
    )
    return raw.selectExpr(*field_exprs, *LINEAGE_COLUMNS, *ORIGIN_COLUMNS)


def _extract_event_fields(raw: DataFrame) -> DataFrame:
    # The explode blocks predicate pushdown, so each line is parsed once rather than once per rule.
    event_expr = parse_json_object("raw_json", to_ddl(EVENT_FIELDS))
    # Reuse an existing claim_id column so that Spark preserves the input's known partitioning.
    claim_id_expr = (
        "claim_id" if "claim_id" in raw.columns else "event.ClaimID AS claim_id"
    )
    return raw.selectExpr("*", f"explode(array({event_expr})) AS event").selectExpr(
        claim_id_expr,
        "event.MemberID AS member_id",
        "event.ProviderID AS provider_id",
        "event.ClaimDate AS raw_claim_date",
        f"{json_money('event.Amount', 'raw_json', 'Amount')} AS amount",
        "event.Status AS raw_status",
        "event.ICD10Codes AS raw_icd10_codes",
        "event.CPTCodes AS raw_cpt_codes",
        "event.EventTimestamp AS raw_event_timestamp",
        *LINEAGE_COLUMNS,
        *ORIGIN_COLUMNS,
        "raw_json",
    )


def _upsert_precedence(version_column: str) -> tuple[str, ...]:
    """Return the sort order whose first row matches the result of upserting deliveries in sequence.

    An equal version does not overwrite the stored row, so ties go to the earliest delivery. A row
    with a null version is always overwritten, so among those the latest delivery ranks first.
    """
    return (
        f"{version_column} DESC NULLS LAST",
        f"unix_micros(landed_at) * nvl2({version_column}, 1, -1)",
    )


CLAIMS_BATCH = Feed(
    name="claims_batch",
    source=StrictCsv(BATCH_HEADER),
    raw_columns={**dict.fromkeys(BATCH_HEADER.values(), "string"), **LINEAGE_COLUMNS},
    prepare=_extract_batch_fields,
    typing=_BATCH_CAST_EXPRS,
    columns={
        **CLAIM_COLUMNS,
        "claim_type": "string",
        "submission_channel": "string",
        "notes": "string",
        "ingest_timestamp": "timestamp",
        **LINEAGE_COLUMNS,
    },
    rules=(_AMOUNT_RULE, _DATE_RULE, *_FIELD_RULES),
    key="claim_id",
    version="ingest_timestamp",
    precedence=_upsert_precedence("ingest_timestamp"),
    ties=(
        *(
            raw_column
            for raw_column in _BATCH_RAW_COLUMNS.values()
            if raw_column != "claim_id"
        ),
        "source_file",
    ),
    evidence={f"raw_{name}": "string" for name in _BATCH_CAST_EXPRS},
    required=("claim_id",),
)

CLAIMS_STREAM = Feed(
    name="claims_stream",
    source=JsonLines(),
    raw_columns={"raw_json": "string", **LINEAGE_COLUMNS},
    prepare=_extract_event_fields,
    typing=_EVENT_CAST_EXPRS,
    columns={**EVENT_COLUMNS, **LINEAGE_COLUMNS},
    rules=(_AMOUNT_RULE, *_FIELD_RULES),
    key="claim_id",
    version="event_timestamp",
    precedence=_upsert_precedence("event_timestamp"),
    ties=("raw_json", "source_file"),
    evidence={"raw_json": "string"},
    required=("claim_id", "member_id", "provider_id"),
)
