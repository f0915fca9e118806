"""Builders for small test inputs. All people, addresses, ids and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimlake.datasets import REVIEW_COLUMNS, REVIEWS, Lakehouse
from claimlake.feeds import FEEDS, Feed
from claimlake.feeds.claims import BATCH_HEADER

TABLES = {**{feed.name: feed.raw_columns for feed in FEEDS}, REVIEWS: REVIEW_COLUMNS}

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
    "boolean": pa.bool_(),
}


def day(day_of_year: int) -> datetime:
    """Return midnight on the given day of 2024, where day 1 is January 1."""
    return datetime(2023, 12, 31) + timedelta(days=day_of_year)


def batch_claim(claim_id: str | None = "C1", landed: int = 10, **changes) -> dict:
    return {
        "claim_id": claim_id,
        "member_id": "M1",
        "provider_id": "P1",
        "claim_date": "2024-01-05",
        "service_date": "2024-01-04",
        "amount": "100.00",
        "status": "Paid",
        "icd10_codes": "A10.1",
        "cpt_codes": "99201",
        "claim_type": "Outpatient",
        "submission_channel": "EDI",
        "notes": None,
        "ingest_timestamp": "2024-01-05 08:00:00",
        "source_file": f"claims_{landed}.csv",
        "landed_at": day(landed),
        **changes,
    }


def raw_line(text: str, landed: int = 10) -> dict:
    return {
        "raw_json": text,
        "source_file": f"lines_{landed}.json",
        "landed_at": day(landed),
    }


def event(claim_id: str | None = "C1", landed: int = 10, **changes) -> dict:
    fields = {
        "ClaimID": claim_id,
        "MemberID": "M1",
        "ProviderID": "P1",
        "ClaimDate": "2024-01-05",
        "Amount": 100,
        "Status": "Paid",
        "ICD10Codes": "A10.1",
        "CPTCodes": "99201",
        "EventTimestamp": "2024-01-05T08:00:00",
    }
    return raw_line(json.dumps({**fields, **changes}), landed)


def location(address: str | None = "1 Test Road") -> dict:
    return {"Address": address, "City": "Sampleton", "State": "ZZ"}


def provider(provider_id: str | None = "P1", landed: int = 1, **changes) -> dict:
    fields = {
        "ProviderID": provider_id,
        "Name": "Sample Clinic",
        "Specialties": ["Cardiology"],
        "Locations": [location()],
        "IsActive": True,
        "TIN": "000000001",
        "LastVerified": "2023-06-01",
    }
    return raw_line(json.dumps({**fields, **changes}), landed)


def member(member_id: str | None = "M1", landed: int = 1, **changes) -> dict:
    return {
        "member_id": member_id,
        "name": "Ann Sample",
        "dob": datetime(1984, 7, 19),
        "gender": "F",
        "region": "East",
        "plan_type": "PPO",
        "effective_date": datetime(2020, 1, 1),
        "email": "ann@example.com",
        "is_active": True,
        "last_updated": datetime(2023, 1, 1),
        "landed_at": day(landed),
        **changes,
    }


def diagnosis(
    code: str | None = "A10.1",
    description: str | None = "Sample fever",
    landed: int = 1,
) -> dict:
    lineage = {"source_file": f"codes_{landed}.csv", "landed_at": day(landed)}
    return {"code": code, "description": description, **lineage}


def review(claim_id: str, is_fraud: bool | None, review_day: int = 30) -> dict:
    return {"claim_id": claim_id, "reviewed_at": day(review_day), "is_fraud": is_fraud}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_extract(folder: Path, **tables: list[dict]) -> str:
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_extract(folder: str) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in TABLES
    }


def to_claims_csv(*claims: dict) -> str:
    buffer = io.StringIO()
    records = ([claim[name] for name in BATCH_HEADER.values()] for claim in claims)
    csv.writer(buffer, lineterminator="\n").writerows([list(BATCH_HEADER), *records])
    return buffer.getvalue()


def to_json_lines(*lines: dict) -> str:
    return "".join(f"{row['raw_json']}\n" for row in lines)


def write_landing_file(
    lake: Lakehouse, feed: Feed, name: str, text: str, landed: int | None = None
) -> Path:
    """Write a file to the landing zone, under a `landed_at` partition if an arrival day is given."""
    folder = Path(lake.landing(feed).path)
    if landed:
        folder /= f"landed_at={day(landed):%Y%m%dT%H%M%SZ}"
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")
    return folder / name
