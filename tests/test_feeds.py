"""Edge cases for type casting, validation rules and deduplication."""

import random
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

from claimlake.datasets import AS_OF_CONF_KEY, Extract
from claimlake.feeds import (
    CLAIMS_BATCH,
    CLAIMS_STREAM,
    DIAGNOSES,
    FEEDS,
    MEMBERS,
    PROVIDERS,
)
from tests.results import collect_as_dict, rows, settings
from tests.samples import (
    batch_claim,
    diagnosis,
    event,
    raw_line,
    member,
    location,
    provider,
)

MISSING_FIELD_ERRORS = [
    "INVALID_AMOUNT",
    "MISSING_MEMBERID",
    "MISSING_PROVIDERID",
    "MISSING_ICD10_CODES",
    "MISSING_CPT_CODES",
    "MISSING_CLAIMID",
]


def conform_values(spark, extract, column, raw_values):
    data = Extract(
        spark,
        extract(
            claims_batch=[batch_claim(text, **{column: text}) for text in raw_values]
        ),
    )
    return collect_as_dict(data.conformed(CLAIMS_BATCH), "claim_id", column)


def test_amounts_round_half_away_from_zero_or_are_null(spark, extract):
    parseable = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "-0.004": "0",
        " 7 ": "7",
        "1.25E3": "1250",
        ".5": "0.5",
    }
    parseable |= {
        "1.5e+00002": "150",
        "1e-99999": "0",
        "1e-999999999": "0",
        "0e99999": "0",
    }
    unparseable = ["n/a", "$5", "1,200.00", "1e16", "1e999999999", "NaN", "5\n"]
    expected = {
        text: Decimal(value) for text, value in parseable.items()
    } | dict.fromkeys(unparseable)
    assert conform_values(spark, extract, "amount", expected) == expected


def test_only_complete_valid_dates_are_parsed(spark, extract):
    unparseable = ["2023-02-29", "01/04/2024", "2024", "2024-01-05 or so", "today"]
    expected = {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(unparseable)
    assert conform_values(spark, extract, "claim_date", expected) == expected


def test_timestamps_without_offset_default_to_utc(spark, extract):
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-01-05T08:00:00.000731Z ": datetime(2024, 1, 5, 8, 0, 0, 731),
        "2024-01-05T08:00:00+05:30": datetime(2024, 1, 5, 2, 30),
        "2024-01-05T08:00": datetime(2024, 1, 5, 8),
        "2024-01-05": datetime(2024, 1, 5),
    } | dict.fromkeys(
        ["0000-00-00 00:00:00", "12:30:00", "01/02/2024 14:53", "2024-01-05 24:30:00"]
    )
    assert conform_values(spark, extract, "ingest_timestamp", expected) == expected


def test_code_lists_preserve_order_whitespace_and_empty_entries(spark, extract):
    expected = {"b20; a10.1;;b20;": ["B20", " A10.1", "", "B20", ""]}
    assert conform_values(spark, extract, "icd10_codes", expected) == expected


def test_batch_validation_rules(spark, extract):
    claims = [
        batch_claim("free", amount="0"),
        batch_claim("same day", service_date="2024-01-05"),
        batch_claim("undated", service_date="unknown", status=None),
        batch_claim("negative", amount="-0.01"),
        batch_claim("two faults", service_date="2024-01-06", status=" PAID"),
        batch_claim(
            "",
            amount=None,
            member_id="",
            provider_id=None,
            icd10_codes="",
            cpt_codes=None,
        ),
    ]
    rejected_df = Extract(spark, extract(claims_batch=claims)).rejected(CLAIMS_BATCH)
    assert collect_as_dict(rejected_df, "claim_id", "errors") == {
        "negative": ["INVALID_AMOUNT"],
        "two faults": ["SERVICE_AFTER_CLAIM_DATE", "INVALID_STATUS"],
        None: MISSING_FIELD_ERRORS,
    }


def test_line_that_is_not_a_single_json_object_is_rejected(spark, extract):
    # These lines are intentionally malformed.
    valid = event()["raw_json"]
    malformed = [
        "",
        " ",
        "null",
        "{oops",
        valid[:-1],
        valid[:40],
        valid + " x",
        valid + "}",
        valid * 2,
        f"[{valid}]",
    ]
    malformed += [
        valid.replace('"', "'"),
        valid.replace("100", "NaN"),
        valid.replace('C1"', "C1\\q"),
    ]
    data = Extract(
        spark, extract(claims_stream=[raw_line(text) for text in [valid, *malformed]])
    )
    assert collect_as_dict(
        data.rejected(CLAIMS_STREAM), "raw_json", "errors"
    ) == dict.fromkeys(malformed, MISSING_FIELD_ERRORS)


def test_event_amounts_must_be_json_numbers_and_round_as_exact_decimals(spark, extract):
    expected = {
        "1.005": Decimal("1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        "1234567890123456.78": Decimal("1234567890123456.78"),
        "1.25E3": Decimal(1250),
    } | dict.fromkeys(['"12.5"', '"NaN"', "1e16", "1e999999999", "[1]", "true"])
    lines = [
        raw_line(f'{{"Amount": {text}, "ClaimID": "C1"}}') | {"source_file": text}
        for text in expected
    ]
    conformed_df = Extract(spark, extract(claims_stream=lines)).conformed(CLAIMS_STREAM)
    assert (
        collect_as_dict(conformed_df.filter("claim_id = 'C1'"), "source_file", "amount")
        == expected
    )


def test_event_fields_are_top_level_case_sensitive_and_untrimmed(spark, extract):
    edge_case = event(
        MemberID="",
        ICD10Codes="a10.1",
        CPTCodes=99201,
        status="Void",
        Extra={"Status": "Void"},
    )
    valid_df = Extract(
        spark, extract(claims_stream=[edge_case, event("C2", ICD10Codes="")])
    ).valid(CLAIMS_STREAM)
    assert rows(valid_df, "member_id", "icd10_codes", "cpt_codes", "status") == [
        ("", ["a10.1"], ["99201"], "PAID"),
        ("M1", [""], ["99201"], "PAID"),
    ]


def test_members_are_validated_unmasked_and_quarantined_masked(spark, extract):
    members = [
        member("oldest", dob=datetime(1905, 1, 1), email=None, gender=" m"),
        member(
            "newborn", dob=datetime(2025, 1, 1, 23), effective_date=datetime(2025, 1, 1)
        ),
        member("too old", dob=datetime(1904, 12, 31, 23)),
        member("unborn", dob=datetime(2025, 1, 2), effective_date=None),
        member("no at", email="nobody"),
        member("line break", email="a@b.cd\n", gender=None, dob=None),
    ]
    rejected_df = Extract(spark, extract(members=members)).rejected(MEMBERS)
    assert rows(rejected_df, "member_id", "email", "dob", "errors") == [
        (
            "line break",
            "a*****@b.cd\n",
            None,
            ["INVALID_DOB", "INVALID_EMAIL", "INVALID_GENDER"],
        ),
        ("no at", "n*****", date(1984, 1, 1), ["INVALID_EMAIL"]),
        ("too old", "a*****@example.com", date(1904, 1, 1), ["INVALID_DOB"]),
        (
            "unborn",
            "a*****@example.com",
            date(2025, 1, 1),
            ["INVALID_DOB", "INVALID_EFFECTIVE_DATE"],
        ),
    ]


def test_extract_as_of_date_is_configurable(spark, extract):
    folder = extract(members=[member(effective_date=datetime(2026, 1, 1))])
    assert Extract(spark, folder).valid(MEMBERS).count() == 0
    with settings(spark, {AS_OF_CONF_KEY: "2026-01-01"}):
        assert Extract(spark, folder).valid(MEMBERS).count() == 1


def test_provider_keeps_first_valid_specialty_and_location(spark, extract):
    locations = ["no object", location("9"), location("1")]
    record = provider(Specialties=[None, "Surgery", "Allergy"], Locations=locations)
    data = Extract(spark, extract(providers=[record]))
    assert data.conformed(PROVIDERS).count() == 9
    current = rows(data.current(PROVIDERS), "specialty", "address", "source_file")
    assert current == [("Surgery", "9", "lines_1.json")]


def test_provider_validation_rules(spark, extract):
    records = [
        provider("no tax id", TIN=None, IsActive="Y"),
        provider("numeric tax id", TIN=123456789),
        provider("short tax id", TIN="12345678"),
        provider("empty", Specialties=[], Locations=[location(None)]),
        provider("no list", Specialties="Surgery"),
        raw_line("{oops"),
    ]
    rejected_df = Extract(spark, extract(providers=records)).rejected(PROVIDERS)
    assert collect_as_dict(rejected_df, "provider_id", "errors") == {
        "short tax id": ["INVALID_TIN"],
        "empty": ["MISSING_SPECIALTY", "INCOMPLETE_LOCATION"],
        "no list": ["MISSING_SPECIALTY"],
        None: [
            "MISSING_PROVIDERID",
            "MISSING_NAME",
            "MISSING_SPECIALTY",
            "INCOMPLETE_LOCATION",
        ],
    }


def test_invalid_diagnosis_update_keeps_previous_description(spark, extract):
    releases = [
        diagnosis(" a15.0 ", "old"),
        diagnosis("A15.0", " ", 2),
        diagnosis("A15", "old"),
    ]
    releases += [diagnosis("A15", text, 2) for text in ("second", "new")]
    releases += [diagnosis(code) for code in ("U07.1", "A15.", "A15.12345", None)]
    current_df = Extract(spark, extract(diagnosis_ref=releases)).current(DIAGNOSES)
    assert collect_as_dict(current_df, "code", "description") == {
        "A15.0": "old",
        "A15": "new",
    }


def upsert_sequentially(claims):
    """Upsert deliveries in arrival order, using the latest row per claim from each delivery."""
    target = {}
    by_arrival = sorted(claims, key=lambda row: (row["landed_at"], row["claim_id"]))
    for (_, claim_id), versions in groupby(
        by_arrival, lambda row: (row["landed_at"], row["claim_id"])
    ):
        sorted_versions = sorted(
            versions, key=lambda row: [(x is None, x) for x in row.values()]
        )
        incoming = max(sorted_versions, key=lambda row: row["ingest_timestamp"] or "")
        existing_timestamp = target.get(claim_id, {}).get("ingest_timestamp")
        if (
            existing_timestamp is None
            or (incoming["ingest_timestamp"] or "") > existing_timestamp
        ):
            target[claim_id] = incoming
    return target


def test_deduplication_matches_sequential_upserts(spark, extract):
    rng = random.Random(1)
    claims = [
        batch_claim(
            f"C{rng.randrange(150)}",
            landed=rng.randrange(1, 4),
            amount=rng.choice(["9.00", "10.00", "-1.00"]),
            notes=rng.choice([None, "a", "B"]),
            ingest_timestamp=rng.choice(
                [None, None, "2024-01-01 00:00:00", "2024-01-02 00:00:00"]
            ),
        )
        for _ in range(900)
    ]
    expected = upsert_sequentially(
        [row for row in claims if row["amount"] != "-1.00"]
    ).values()
    columns = ("claim_id", "amount", "notes", "source_file")
    current_df = Extract(spark, extract(claims_batch=claims)).current(CLAIMS_BATCH)
    actual = rows(current_df, *(f"string({name})" for name in columns))
    assert actual == sorted(tuple(row[name] for name in columns) for row in expected)


def test_valid_and_rejected_counts_sum_to_conformed_count(spark, small_data):
    data = Extract(spark, small_data)
    for feed in FEEDS:
        assert (
            data.valid(feed).count() + data.rejected(feed).count()
            == data.conformed(feed).count()
        )
