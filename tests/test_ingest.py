"""Tests for ingestion from the landing zone to bronze."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from claimlake.feeds import CLAIMS_BATCH, CLAIMS_STREAM, DIAGNOSES, MEMBERS
from claimlake.plans.compaction import compact_by_month, monthly_layout
from claimlake.plans.ingest import append_deliveries, ingest
from tests.results import collect_as_dict, rows, settings
from tests.samples import (
    batch_claim,
    to_claims_csv,
    day,
    write_landing_file,
    member,
    write_table,
)

RUN_AT = day(100)


def test_each_file_is_ingested_once_with_name_and_arrival_time(lake):
    os.utime(
        write_landing_file(lake, CLAIMS_STREAM, "a b+100%.json", "first\n\n"),
        (86400, 86400),
    )
    ingest(lake, CLAIMS_STREAM, day(1))
    write_landing_file(
        lake, CLAIMS_STREAM, "source_file=b%3A.json/part-0", "second\n", landed=2
    )
    ingest(lake, CLAIMS_STREAM, day(3))
    ingest(lake, CLAIMS_STREAM, day(4))
    assert rows(lake.bronze(CLAIMS_STREAM).read().drop("source_path")) == [
        ("", "a b+100%.json", datetime(1970, 1, 2), day(1)),
        ("first", "a b+100%.json", datetime(1970, 1, 2), day(1)),
        ("second", "b:.json", day(2), day(3)),
    ]


def test_file_with_old_modification_time_is_not_skipped(lake):
    write_landing_file(lake, CLAIMS_STREAM, "new.json", "new\n")
    ingest(lake, CLAIMS_STREAM, RUN_AT)
    os.utime(
        write_landing_file(lake, CLAIMS_STREAM, "old.json", "old\n"), (86400, 86400)
    )
    ingest(lake, CLAIMS_STREAM, RUN_AT)
    assert rows(lake.raw(CLAIMS_STREAM), "raw_json") == [("new",), ("old",)]


def test_malformed_file_is_fully_rejected_without_affecting_others(lake):
    # All files but the first two are intentionally malformed.
    valid_csv = to_claims_csv(batch_claim(notes=' said "no", then\\left '))
    files = {
        "sound.csv": f"\n  \n{valid_csv}\n",
        "header_only.csv": to_claims_csv(),
        "short.csv": valid_csv + "C2,M2\n",
        "long.csv": valid_csv.rstrip() + ",surplus\n",
        "renamed.csv": valid_csv.replace("Amount", "Billed"),
        "header_last.csv": "".join(reversed(valid_csv.splitlines(keepends=True))),
        "source_file=parts.csv/0.csv": valid_csv,
        "source_file=parts.csv/1.csv": valid_csv + "C2\n",
    }
    for name, text in files.items():
        write_landing_file(lake, CLAIMS_BATCH, name, text, landed=1)
    for _ in range(2):
        ingest(lake, CLAIMS_BATCH, RUN_AT)
    assert rows(lake.raw(CLAIMS_BATCH), "source_file", "notes") == [
        ("sound.csv", ' said "no", then\\left ')
    ]
    assert collect_as_dict(
        lake.failed_loads(CLAIMS_BATCH).read(), "source_file", "problem"
    ) == {
        **dict.fromkeys(["short.csv", "long.csv", "parts.csv"], "WRONG_FIELD_COUNT"),
        **dict.fromkeys(["renamed.csv", "header_last.csv"], "WRONG_HEADER"),
    }


def test_malformed_file_does_not_affect_same_named_file_in_its_delivery(lake):
    valid_path = write_landing_file(
        lake,
        CLAIMS_BATCH,
        "east side/claims.csv",
        to_claims_csv(batch_claim()),
        landed=1,
    )
    malformed_path = write_landing_file(
        lake, CLAIMS_BATCH, "west/claims.csv", "C2,M2\n", landed=1
    )
    ingest(lake, CLAIMS_BATCH, RUN_AT)
    path_expr = "regexp_replace(source_path, '^file:/*', '/')"
    assert rows(lake.bronze(CLAIMS_BATCH).read(), "claim_id", path_expr) == [
        ("C1", str(valid_path))
    ]
    assert rows(lake.failed_loads(CLAIMS_BATCH).read(), path_expr) == [
        (str(malformed_path),)
    ]


def test_only_first_header_is_dropped_when_file_is_split_across_tasks(lake):
    claims_csv = to_claims_csv(*(batch_claim(f"C{i}") for i in range(200)))
    write_landing_file(lake, CLAIMS_BATCH, "joined.csv", claims_csv * 2)
    with settings(lake.spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        ingest(lake, CLAIMS_BATCH, RUN_AT)
    assert len(lake.raw(CLAIMS_BATCH).inputFiles()) > 2
    assert rows(
        lake.raw(CLAIMS_BATCH), "count(*)", "count_if(claim_id = 'ClaimID')"
    ) == [(401, 1)]


def test_multiline_option_allows_line_breaks_in_quoted_fields(lake):
    feed = CLAIMS_BATCH.with_multiline()
    write_landing_file(
        lake, feed, "a.csv", to_claims_csv(batch_claim(notes="one\ntwo\r\nthree"))
    )
    ingest(lake, feed, RUN_AT)
    assert rows(lake.raw(feed), "notes") == [("one\ntwo\r\nthree",)]


def test_lenient_ingest_keeps_schema_fields_of_every_record(lake):
    text = 'Code,Description\nA10\n\nA11,cut, short\n a12 ,"kept, whole"\nA13,""\n'
    write_landing_file(lake, DIAGNOSES, "codes.csv", text)
    ingest(lake, DIAGNOSES, RUN_AT)
    expected = {"A10": None, "A11": "cut", " a12 ": "kept, whole", "A13": None}
    assert collect_as_dict(lake.raw(DIAGNOSES), "code", "description") == expected


def test_missing_checkpoint_raises_error(lake, monkeypatch):
    write_landing_file(lake, CLAIMS_STREAM, "a.json", "first\n")
    ingest(lake, CLAIMS_STREAM, RUN_AT)
    monkeypatch.setattr(lake, "checkpoint", lambda feed: lake.root / "elsewhere")
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        ingest(lake, CLAIMS_STREAM, RUN_AT)


def test_out_of_order_snapshots_are_ingested_exactly_once(lake):
    for landed in (5, 2):
        file = Path(lake.landing(MEMBERS).path, f"{landed}.parquet")
        write_table(file, "members", [member(landed=landed)] * 2)
        ingest(lake, MEMBERS, RUN_AT)
    progress = lake.bronze(MEMBERS).progress()
    ingest(lake, MEMBERS, RUN_AT)
    assert rows(lake.raw(MEMBERS), "landed_at") == [(day(2),)] * 2 + [(day(5),)] * 2
    assert lake.bronze(MEMBERS).progress() == progress


def test_snapshot_can_be_ingested_across_multiple_runs(lake):
    for member_id in ("M1", "M2"):
        write_table(
            Path(lake.landing(MEMBERS).path, f"{member_id}.parquet"),
            "members",
            [member(member_id)],
        )
        ingest(lake, MEMBERS, RUN_AT)
    assert rows(lake.raw(MEMBERS), "member_id", "landed_at") == [
        ("M1", day(1)),
        ("M2", day(1)),
    ]


def test_compaction_sizes_files_by_month_and_preserves_rows(lake):
    lines_df = lake.spark.range(0, 3000, numPartitions=12).selectExpr(
        "if(id % 100 = 1, '', sha2(string(id), 512)) AS raw_json",
        "'a.json' AS source_file",
        "if(id % 100 = 0, TIMESTAMP '2024-01-31 23:59:59Z', TIMESTAMP '2024-02-01 00:00:00Z') AS landed_at",
    )
    append_deliveries(lake, CLAIMS_STREAM, lines_df, RUN_AT)
    bronze = lake.bronze(CLAIMS_STREAM)
    before_df = bronze.read()
    for _ in range(2):
        compact_by_month(bronze, file_bytes=100_000)
    assert rows(bronze.read()) == rows(before_df)
    layout = rows(
        monthly_layout(bronze), "month(month_start)", "row_count", "stored_files"
    )
    assert layout == [(1, 30, 1), (2, 2970, 4)]
    assert "month_start=2024-02-01" in (bronze.location() / "base").names()
