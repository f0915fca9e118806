"""Boundary tests for the reports, checked against hand-calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from claimlake.jobs import REPORTS
from tests.results import rows
from tests.samples import batch_claim, day, diagnosis, event, member, provider, review


@pytest.fixture
def report(spark, extract):
    def run_report(name, *columns, **tables):
        data_dir = extract(
            **{"members": [member()], "providers": [provider()], **tables}
        )
        return rows(REPORTS[name](spark, data_dir), *columns)

    return run_report


def dated_claim(claim_id, claim_date, amount, **changes):
    return batch_claim(
        claim_id,
        **{
            "claim_date": claim_date,
            "service_date": claim_date,
            "amount": str(amount),
            **changes,
        },
    )


def test_mean_amount_rounds_half_up(report):
    claims = [
        dated_claim(f"C{n}", "2024-01-31", "0.01" if n == 0 else 0) for n in range(32)
    ]
    assert report("provider_monthly_summary", claims_batch=claims) == [
        ("P1", date(2024, 1, 1), "PAID", 32, Decimal("0.01"), Decimal("0.000313"))
    ]


def test_high_cost_threshold_is_exclusive(report):
    claims = [
        dated_claim("C1", "2023-12-31", 20_000),
        dated_claim("C2", "2024-01-01", 20_000),
    ]
    claims += [
        dated_claim("C3", "2024-02-01", 5, status="Rejected"),
        dated_claim("C4", "2024-03-01", "0.01"),
    ]
    assert report("high_cost_members", claims_batch=claims) == [
        ("M1", 2024, 2, Decimal("20000.01"), date(2024, 3, 1), Decimal("20000.01"))
    ]


def test_billing_spike_baseline_counts_missing_months_as_zero(report):
    amounts = {1: 900, 2: 100, 5: 150, 6: 150, 10: 500}
    claims = [
        dated_claim(f"C{month}", f"2024-{month:02d}-15", amount)
        for month, amount in amounts.items()
    ]
    assert report("provider_billing_spikes", claims_batch=claims) == [
        ("P1", date(2024, 5, 1), 1, 150, 100, pytest.approx(4.5))
    ]


def test_diagnosis_ranking_breaks_ties_by_lowest_code(report):
    claims = [
        dated_claim(
            f"C{n}", "2024-01-05", max(20 - n, 11), icd10_codes=f" a{n + 10};B10"
        )
        for n in range(11)
    ]
    ranked = report("top_diagnoses_by_region", "cost_rank", "code", claims_batch=claims)
    assert ranked == [(n + 1, f"A{n + 10}") for n in range(10)]


def test_duplicate_billing_ignores_code_order(report):
    claims = [
        batch_claim("C2", claim_date="2024-01-05", cpt_codes="1;2"),
        batch_claim("C1", claim_date="2024-01-08", cpt_codes="2; 1;;1"),
        batch_claim("C0", claim_date=None, cpt_codes="1;2"),
        batch_claim("C3", cpt_codes="1"),
    ]
    actual = report(
        "duplicate_billing",
        "claim_id",
        "original_claim_id",
        "days_after",
        claims_batch=claims,
    )
    assert actual == [("C0", "C2", None), ("C1", "C2", 3)]


def test_claim_lag_counts_calendar_months(report):
    claims = [
        dated_claim("C1", "2024-01-31", 30),
        dated_claim("C2", "2024-02-01", 10, service_date="2024-01-31"),
    ]
    assert report("claim_lag_triangle", claims_batch=claims) == [
        (date(2024, 1, 1), 0, 1, 30, 30, 0.75),
        (date(2024, 1, 1), 1, 1, 10, 40, 1.0),
    ]


def test_service_on_coverage_start_date_is_eligible(report):
    claims = [
        dated_claim("C1", "2020-01-01", 1),
        dated_claim("C2", "2019-12-31", 1, provider_id="P2"),
    ]
    providers = [provider(), provider("P2", IsActive=False)]
    actual = report(
        "claim_eligibility_exceptions",
        "reasons",
        claims_batch=claims,
        providers=providers,
    )
    assert actual == [(["BEFORE_COVER", "PROVIDER_INACTIVE"],)]


def test_reconciliation_reports_no_newer_feed_for_equal_timestamps(report):
    events = [event("C1", Amount=100.01, ICD10Codes="a10.1"), event("C2")]
    assert report(
        "cross_feed_reconciliation", claims_batch=[batch_claim()], claims_stream=events
    ) == [("C1", ["amount", "icd10_codes"], 100, Decimal("100.01"), None)]


def test_coverage_tracks_plan_changes_and_ends_for_inactive_or_removed_members(report):
    update = {"landed": 200, "last_updated": datetime(2024, 4, 16)}
    members = [member(f"M{n}") for n in (1, 2, 3)]
    members += [
        member("M1", plan_type="HMO", **update),
        member("M2", is_active=False, **update),
    ]
    claims = [dated_claim("C1", "2024-04-15", 100), dated_claim("C2", "2024-04-16", 30)]
    claims += [
        dated_claim("C3", "2024-04-20", 999, member_id="M2"),
        dated_claim("C4", "2024-05-01", 7, member_id="M3"),
    ]
    claims += [dated_claim("C5", "2024-08-01", 999, member_id="M3")]
    assert report("cost_per_member_month", claims_batch=claims, members=members) == [
        ("HMO", date(2024, 4, 1), 1, 30, 0.5, 60),
        ("PPO", date(2024, 4, 1), 1, 100, 2, 50),
        ("PPO", date(2024, 5, 1), 1, 7, 1, 7),
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "fraud_by_plan",
            [("PPO", "NORMAL", 2, 5100), (None, "HIGH_RISK", 1, Decimal("5000.01"))],
        ),
        ("claims_by_provider", [("P1", 2), (None, 1)]),
        (
            "amount_by_month",
            [(date(2024, 1, 1), 2, 5100), (None, 1, Decimal("5000.01"))],
        ),
        (
            "orphan_references",
            [
                ("claims_batch", "C2", "diagnosis", "Z99"),
                ("claims_batch", "C2", "member", "m1"),
                ("claims_batch", "C2", "provider", "P1 "),
            ],
        ),
    ],
)
def test_claim_in_both_feeds_counts_twice_and_unmatched_keys_group_under_null(
    report, name, expected
):
    orphan_claim = dated_claim(
        "C2",
        None,
        "5000.01",
        member_id="m1",
        provider_id="P1 ",
        icd10_codes="Z99;A10.1;Z99",
    )
    claims = [dated_claim("C1", "2024-01-31", 5000), orphan_claim]
    assert (
        report(
            name,
            claims_batch=claims,
            claims_stream=[event()],
            diagnosis_ref=[diagnosis()],
        )
        == expected
    )


def version(ingest_day, landed, amount, status="Paid", claim_id="C1"):
    return batch_claim(
        claim_id,
        landed,
        amount=str(amount),
        status=status,
        ingest_timestamp=str(day(ingest_day)),
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "claim_version_history",
            [
                ("C1", day(1), day(3), 1, "P1", 10, "PENDING"),
                ("C1", day(3), None, 2, "P1", 30, "PAID"),
            ],
        ),
        ("claim_status_transitions", [("PENDING", "PAID", 1, 48, 48, 20)]),
        (
            "quarantine_backlog",
            [
                ("C1", "STALE", 1, day(20), ["INVALID_AMOUNT"]),
                ("C2", "NEVER_LOADED", 1, day(20), ["INVALID_STATUS"]),
            ],
        ),
        (
            "file_lineage_audit",
            [
                ("claims_10.csv", day(10), 2, 0, 1, 1, 30),
                ("claims_20.csv", day(20), 5, 3, 2, 0, 0),
            ],
        ),
        ("duplicate_key_profile", [(7, 1, 2, 1, 4, 5)]),
    ],
)
def test_reports_handle_duplicate_late_tied_and_quarantined_versions(
    report, name, expected
):
    claims = [version(3, 10, 30)] * 2 + [
        version(3, 20, 1),
        version(1, 20, 10, "Pending"),
        version(4, 20, -1),
    ]
    claims += [version(1, 20, 5, "Lost", "C2"), version(1, 20, 5, claim_id=None)]
    assert [
        row[1:] for row in report(name, claims_batch=claims) if row[0] == "claims_batch"
    ] == expected


def test_reverting_to_previous_plan_starts_new_period(report):
    plans = {1: "PPO", 2: "PPO", 3: "HMO", 4: "PPO"}
    members = [
        member(landed=update_day, last_updated=day(update_day), plan_type=plan)
        for update_day, plan in plans.items()
    ]
    assert report(
        "member_plan_history", "valid_from", "valid_to", "plan_type", members=members
    ) == [
        (day(1), day(3), "PPO"),
        (day(3), day(4), "HMO"),
        (day(4), None, "PPO"),
    ]


def test_row_is_overdue_only_after_24_hours(report):
    timestamps = [
        "2024-01-09 00:00:00",
        "2024-01-08 23:30:00",
        "2024-01-10 00:30:00",
        "soon",
    ]
    claims = [
        batch_claim(landed=10, ingest_timestamp=timestamp) for timestamp in timestamps
    ]
    assert report("feed_freshness", claims_batch=claims) == [
        ("claims_batch", date(2024, 1, 1), 4, 1, 1, 16.0, 24.5)
    ]


def test_sole_cause_count_excludes_rows_failing_multiple_rules(report):
    claims = [
        batch_claim(),
        batch_claim(),
        batch_claim(amount="-1"),
        batch_claim(amount="-1", status="Lost"),
    ]
    assert [
        row for row in report("quality_scorecard", claims_batch=claims) if row[3]
    ] == [
        ("claims_batch", "INVALID_AMOUNT", 4, 2, 1, 0.5),
        ("claims_batch", "INVALID_STATUS", 4, 1, 0, 0.25),
    ]


def test_k_anonymity_requires_at_least_five_members_per_group(report):
    years = [1980] * 5 + [1981] * 4 + [1982]
    members = [
        member(f"M{n}", dob=datetime(year, n + 1, 1)) for n, year in enumerate(years)
    ]
    members.append(member("M10", dob=datetime(1980, 1, 1), region=None))
    assert report("masked_member_exposure", members=members) == [
        ("East", 10, 3, 1, 1, 5),
        (None, 1, 1, 1, 1, 1),
    ]


def test_provider_risk_ranking_breaks_ties_by_lowest_id(report):
    amounts = [*range(6009, 6000, -1), 6000, 6000, 5000]
    ids = [f"P{n:02}" for n in range(len(amounts))]
    claims = [
        dated_claim(provider_id, "2024-01-05", amount, provider_id=provider_id)
        for provider_id, amount in zip(ids, amounts)
    ]
    tables = {"claims_batch": claims, "providers": list(map(provider, ids))}
    assert report(
        "provider_risk_ranking", "risk_rank", "provider_id", "specialty_share", **tables
    ) == [(rank, provider_id, 11 / 12) for rank, provider_id in enumerate(ids[:10], 1)]


def test_outlier_must_exceed_iqr_fence_in_group_of_at_least_twenty(report):
    amounts = {"20": [*range(1, 19), 45, "45.01"], "19": [*range(1, 19), 9000]}
    claims = [
        dated_claim(f"C{code}-{amount}", "2024-01-05", amount, cpt_codes=code)
        for code in amounts
        for amount in amounts[code]
    ]
    assert report("claim_amount_outliers", claims_batch=claims) == [
        ("claims_batch", "C20-45.01", "P1", "20", Decimal("45.01"), 20, 5, 15)
    ]


def test_lift_deduplicates_codes_within_claim(report):
    codes = [("A; a ;", "1;1"), ("A", "1;2"), ("B", "2"), ("B", "2")]
    claims = [
        batch_claim(f"C{n}", icd10_codes=icd10, cpt_codes=cpt)
        for n, (icd10, cpt) in enumerate(codes)
    ]
    assert report("diagnosis_procedure_pairs", claims_batch=claims) == [
        ("A", "1", 2, 2, 2, 2.0),
        ("A", "2", 1, 2, 3, 2 / 3),
        ("B", "2", 2, 2, 3, 4 / 3),
    ]


def test_bundle_requires_three_claims_and_ignores_code_order(report):
    code_lists = ["1;2;3", "3;2;1", "2; 1 ;3;3", "1;2", "4;5", "5;4", "4", "5"]
    claims = [
        batch_claim(f"C{n}", cpt_codes=codes) for n, codes in enumerate(code_lists)
    ]
    assert report("procedure_bundles", claims_batch=claims) == [
        ("1;2", 2, 4, 0.5),
        ("1;2;3", 3, 3, 0.375),
        ("1;3", 2, 3, 0.375),
        ("2;3", 2, 3, 0.375),
    ]


def test_consolidation_prefers_stream_event_only_if_newer(report):
    events = [
        event("C1"),
        event("C2", EventTimestamp="2024-01-05T08:00:01"),
        event("C3", EventTimestamp=None),
    ]
    tables = {
        "claims_batch": [batch_claim(f"C{n}") for n in (1, 2, 3)],
        "claims_stream": events,
    }
    assert report("claims_consolidated", "claim_id", "feed", **tables) == [
        ("C1", "claims_batch"),
        ("C2", "claims_stream"),
        ("C3", "claims_batch"),
    ]


def test_volume_at_exactly_double_or_half_baseline_is_not_flagged(report):
    row_counts = {1: 4, 2: 4, 3: 4, 4: 4, 8: 8, 9: 9, 10: 2, 11: 1}
    claims = [
        batch_claim(landed=landed)
        for landed, row_count in row_counts.items()
        for _ in range(row_count)
    ]
    assert report(
        "delivery_volume_check",
        "landed_at",
        "usual_rows",
        "finding",
        claims_batch=claims,
    ) == [
        *((day(landed), None, None) for landed in (1, 2, 3, 4)),
        (day(8), 4.0, None),
        (day(9), 4.0, "SURPLUS"),
        (day(10), 4.0, None),
        (day(11), 4.0, "SHORT"),
    ]


def test_fraud_rule_evaluation_uses_latest_conclusive_review(report):
    claims = [
        dated_claim(f"C{n}", "2024-01-05", amount)
        for n, amount in enumerate([6000, 7000, 8000, 5000])
    ]
    reviews = [
        review("C0", True),
        review("C0", None, 31),
        review("C1", True),
        review("C1", False, 31),
    ]
    reviews += [review("C3", False), review("C3", True)]
    columns = (
        "fraud_flag",
        "claim_count",
        "judged_count",
        "fraud_amount",
        "hit_rate",
        "fraud_share",
    )
    assert report(
        "fraud_rule_evaluation", *columns, claims_batch=claims, fraud_reviews=reviews
    ) == [
        ("HIGH_RISK", 3, 2, 6000, 0.5, 0.5),
        ("NORMAL", 1, 1, 5000, 1.0, 0.5),
    ]
