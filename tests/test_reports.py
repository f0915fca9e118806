"""Tests for report edge cases on handcrafted rows, and for approximate results against exact values."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from claimlake.feeds.claims import BATCH_HEADER
from claimlake.fraud.verdicts import get_latest_verdicts
from claimlake.history.members import claims_plan_at_claim_date, member_snapshot_changes
from claimlake.plans.gold import (
    claims_enriched,
    claims_with_fraud_score,
    members_role_views,
)
from claimlake.quality.arrivals import json_schema_drift
from claimlake.quality.keys import orphan_id_matches
from claimlake.quality.profiles import approx_feed_profile, approx_heavy_keys
from claimlake.reports.compliance import audit_sample, regulatory_report
from claimlake.reports.dashboards import (
    approx_amount_quantiles,
    approx_provider_members,
    provider_status_pivot,
)
from tests.results import collect_as_dict, expected_rows, rows
from tests.samples import (
    batch_claim,
    day,
    diagnosis,
    event,
    raw_line,
    member,
    provider,
    read_extract,
    review,
)


def test_claim_id_in_both_feeds_yields_two_rows_with_combined_codes(spark, extract):
    data_dir = extract(
        claims_batch=[batch_claim(icd10_codes="z99;a10.1")],
        claims_stream=[event(MemberID="m1", ICD10Codes="a10.1;")],
        members=[member()],
        diagnosis_ref=[diagnosis()],
    )
    codes = "Z99: \nA10.1: Sample fever\na10.1: \n: "
    actual = rows(
        claims_enriched(spark, data_dir),
        "member_id",
        "provider_id",
        "icd10_code_descriptions",
    )
    assert actual == [("M1", None, codes), (None, None, codes)]


def test_fraud_thresholds_are_exclusive_and_flag_is_independent_of_score(
    spark, extract
):
    expected = [
        ("PAID", "5000.00", "0.1", "NORMAL"),
        ("PAID", "5000.01", "0.9", "HIGH_RISK"),
        ("REJECTED", "1000.00", "0.1", "HIGH_RISK"),
        ("REJECTED", "1000.01", "0.8", "HIGH_RISK"),
        ("REJECTED", "5000.01", "0.9", "HIGH_RISK"),
        (None, "2000.00", "0.1", "NORMAL"),
    ]
    claims = [
        batch_claim(str(case), status=case[0], amount=case[1]) for case in expected
    ]
    scored = claims_with_fraud_score(spark, extract(claims_batch=claims))
    assert (
        rows(scored, "status", "string(amount)", "string(fraud_score)", "fraud_flag")
        == expected
    )


def test_status_pivot_counts_summary_rows_and_claims_separately(spark, extract):
    data_dir = extract(
        claims_batch=[batch_claim(claim_id, status="Approved") for claim_id in "abc"]
        + [batch_claim()]
    )
    columns = ("approved_count", "approved_claims", "rejected_claims", "total_amount")
    assert rows(provider_status_pivot(spark, data_dir), *columns) == [(1, 3, 0, 400)]


def test_member_pii_is_masked_for_unknown_role(spark, extract):
    views = members_role_views(
        spark, extract(members=[member()]), roles=("admins", "interns")
    )
    assert rows(views, "reader_role", "email", "dob") == [
        ("admins", "ann@example.com", date(1984, 7, 19)),
        ("interns", "a*****@example.com", date(1984, 1, 1)),
    ]


def test_schema_drift_detects_all_json_types(spark, extract):
    # The last four lines are intentionally not valid JSON objects.
    lines = [
        '{"Amount": "1", "a\\"b": -1e999, "c": {"Amount": 1, "Amount": 2}}',
        "{}",
        '{"": "{", "e": []}',
    ]
    lines += [
        '{"Amount": true, "c": false, "Amount": null}',
        "",
        "[1]",
        '{"c": 1} x',
        '{"c": "x\\q, "e": 1}',
    ]
    drift = json_schema_drift(
        spark, extract(claims_stream=[raw_line(line) for line in lines])
    )
    assert rows(drift, "field_name", "json_type", "line_count", "declared") == [
        ("", "string", 1, False),
        ("Amount", "null", 1, True),
        ("Amount", "string", 1, True),
        ('a"b', "number", 1, False),
        ("c", "boolean", 1, False),
        ("c", "object", 1, False),
        ("e", "array", 1, False),
        (None, "malformed", 4, False),
    ]


def test_orphan_id_matches_only_when_candidate_is_unique(spark, extract):
    data_dir = extract(
        claims_batch=[
            batch_claim(orphan_id, member_id=orphan_id)
            for orphan_id in ("m-0042 ", "m7", "-0", "M402")
        ],
        members=[member(member_id) for member_id in ("M42", "M7", "M007", "0")],
        providers=[provider()],
    )
    assert rows(
        orphan_id_matches(spark, data_dir),
        "missing_value",
        "candidate_count",
        "matched_id",
    ) == [
        ("-0", 0, None),
        ("M402", 0, None),
        ("m-0042 ", 1, "M42"),
        ("m7", 2, None),
    ]


def test_member_missing_from_one_snapshot_is_deleted_then_reinserted(spark, extract):
    snapshots = [
        member(landed=1),
        member(None, 2),
        member(landed=3),
        member(landed=4, last_updated=day(4)),
    ]
    snapshots.append(member(landed=5, email=None, name="Ann Other"))
    changes = member_snapshot_changes(spark, extract(members=snapshots))
    assert rows(changes, "landed_at", "change_type", "changed_columns") == [
        (day(1), "INSERT", []),
        (day(2), "DELETE", []),
        (day(3), "INSERT", []),
        (day(5), "UPDATE", ["name", "email"]),
    ]


def test_plan_takes_effect_at_first_midnight_on_or_after_change(spark, extract):
    after_midnight = datetime(2024, 1, 3, 0, 0, 1)
    changes = [
        member(plan_type="HMO", last_updated=day(2)),
        member(last_updated=after_midnight),
    ]
    events = [
        event(str(day_number), ClaimDate=f"2024-01-0{day_number}")
        for day_number in range(5)
    ]
    plans = claims_plan_at_claim_date(
        spark, extract(members=changes, claims_stream=events)
    )
    assert rows(plans, "claim_id", "plan_then", "plan_now", "plan_changed") == [
        ("0", None, "PPO", False),
        ("1", None, "PPO", False),
        ("2", "HMO", "PPO", True),
        ("3", "HMO", "PPO", True),
        ("4", "PPO", "PPO", False),
    ]


def test_verdict_uses_latest_conclusive_review_and_resolves_ties_as_fraud(
    spark, extract
):
    reviews = [
        review("cleared", True, 1),
        review("cleared", False, 2),
        review("cleared", None, 3),
    ]
    reviews += [review("tied", False), review("tied", True), review("open", None)]
    reviews_df = spark.read.parquet(
        f"{extract(fraud_reviews=reviews)}/fraud_reviews.parquet"
    )
    assert collect_as_dict(get_latest_verdicts(reviews_df), "claim_id", "verdict") == {
        "cleared": False,
        "tied": True,
    }


def test_regulatory_report_rerun_overwrites_only_affected_quarters(
    spark, extract, tmp_path
):
    def write_report(amount, *claim_dates):
        claims = [
            batch_claim(claim_date, claim_date=claim_date, amount=amount)
            for claim_date in claim_dates
        ]
        return regulatory_report(
            spark, extract(claims_batch=claims), str(tmp_path / "report")
        )

    write_report("1", "2024-02-01", "2024-05-01", "unknown")
    report = write_report("2", "2024-05-01", "unknown")
    totals = collect_as_dict(
        report.filter("breakdown = 'all'"), "quarter_start", "total_amount"
    )
    assert totals == {date(2024, 1, 1): 1, date(2024, 4, 1): 2, None: 2}
    assert len({file.split("/")[-2] for file in report.inputFiles()}) == 3


def test_approx_feed_profile_is_within_tolerance(spark, medium_data):
    claims = read_extract(medium_data)["claims_batch"]
    profile = rows(approx_feed_profile(spark, medium_data))
    assert [row[0] for row in profile] == sorted(BATCH_HEADER.values())
    for column, *exact_stats, approx_distinct in profile:
        values = [claim[column] for claim in claims if claim[column] is not None]
        assert exact_stats == [
            len(claims),
            len(claims) - len(values),
            max(map(len, values)),
        ]
        assert approx_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, medium_data):
    columns = "[provider_id], [member_id], icd10_codes, cpt_codes"
    claims = expected_rows("checked_batch_claims", medium_data, columns)
    heavy_hitters = rows(approx_heavy_keys(spark, medium_data))
    for kind, key_lists in zip(
        ("provider", "member", "diagnosis", "procedure"), zip(*claims), strict=True
    ):
        counts = Counter(
            key for keys in key_lists for key in keys or () if key is not None
        )
        total = counts.total()
        actual = {
            key: (count, kind_total)
            for key_kind, key, count, kind_total in heavy_hitters
            if key_kind == kind
        }
        assert {key for key, count in counts.items() if count >= total / 100} <= set(
            actual
        )
        assert actual == {
            key: (pytest.approx(counts[key], abs=total / 1000), total) for key in actual
        }
        assert all(counts[key] >= total / 200 for key in actual)


def test_approx_member_counts_are_within_tolerance_per_quarter_and_overall(
    spark, medium_data
):
    members = defaultdict(list)
    columns = "provider_id, date_trunc('quarter', claim_date)::DATE, member_id"
    for provider_id, quarter, member_id in expected_rows(
        "claims_unified", medium_data, columns
    ):
        for period in (quarter, None) if quarter else ():
            members[provider_id, period].append(member_id)
    assert {
        row[:2]: row[2:] for row in rows(approx_provider_members(spark, medium_data))
    } == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for key, ids in members.items()
    }


def test_approx_quantiles_are_input_amounts_within_rank_tolerance(spark, extract):
    claims = [batch_claim(f"C{i}", amount=f"{i}.01") for i in range(1, 40_001)]
    claims.append(
        batch_claim("huge", provider_id="unknown", amount="9999999999999999.99")
    )
    cardiology, unmatched = rows(
        approx_amount_quantiles(
            spark, extract(claims_batch=claims, providers=[provider()])
        )
    )
    assert unmatched == (None, 1, *[Decimal("9999999999999999.99")] * 3)
    assert cardiology[:2] == ("Cardiology", 40_000)
    for amount, rank in zip(cardiology[2:], (20_000, 36_000, 39_600), strict=True):
        assert amount % 1 == Decimal("0.01") and abs(amount - rank) <= 40


def test_audit_sample_draws_fixed_fraction_per_stratum(spark, medium_data):
    flag_expr = "if(amount > 5000 OR status = 'REJECTED', 'HIGH_RISK', 'NORMAL')"
    claims = expected_rows(
        "claims_unified", medium_data, f"feed, {flag_expr}, claim_id, amount"
    )
    sample = set(
        rows(
            audit_sample(spark, medium_data), "feed", "fraud_flag", "claim_id", "amount"
        )
    )
    assert sample <= set(claims)
    assert Counter(row[:2] for row in sample) == {
        stratum: math.ceil(size / (10 if stratum[1] == "HIGH_RISK" else 100))
        for stratum, size in Counter(row[:2] for row in claims).items()
    }
