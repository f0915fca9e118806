"""Tests for incremental refreshes from bronze to silver and gold, and for corrections between runs."""

from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest

from claimlake.datasets import AS_OF_CONF_KEY, Extract, Lakehouse
from claimlake.feeds import (
    CLAIMS_BATCH,
    CLAIMS_STREAM,
    DIAGNOSES,
    FEEDS,
    MEMBERS,
    PROVIDERS,
)
from claimlake.jobs import REPORTS
from claimlake.plans.access import query_as_role
from claimlake.plans.catalog import Catalog
from claimlake.plans.compaction import compact_by_month
from claimlake.plans.corrections import (
    BATCH_REPAIRS,
    replay_quarantine,
    rollback_delivery,
)
from claimlake.plans.gold import VIEWS
from claimlake.plans.ingest import ingest
from claimlake.plans.refresh import (
    FailedLoadError,
    backfill,
    rebuild,
    refresh,
    refresh_all,
)
from tests.crashes import crashing_at
from tests.results import (
    DEFINITIONS,
    assert_matches_sql,
    collect_as_dict,
    rows,
    settings,
)
from tests.samples import (
    batch_claim,
    to_claims_csv,
    day,
    event,
    to_json_lines,
    write_landing_file,
    member,
    provider,
    write_table,
)

VERSIONS = {
    None: None,
    1: "2024-01-01T00:00:00",
    2: "2024-01-02T00:00:00",
    3: "2024-01-03T00:00:00",
}


@pytest.mark.parametrize(
    "arrivals", [(1, 2), (2, 1)], ids=["in order", "older delivery last"]
)
def test_later_delivery_overwrites_only_older_or_null_versions(lake, arrivals):
    version_pairs = list(product((None, 1, 2), repeat=2))
    for landing_day in arrivals:
        timestamps = {
            str(pair): VERSIONS[pair[landing_day - 1]] for pair in version_pairs
        }
        events = (
            event(claim_id, Amount=landing_day, EventTimestamp=ts)
            for claim_id, ts in timestamps.items()
        )
        write_landing_file(
            lake, CLAIMS_STREAM, "events.json", to_json_lines(*events), landing_day
        )
        refresh(lake, CLAIMS_STREAM)
    overwritten_pairs = [(None, None), (None, 1), (None, 2), (1, 2)]
    expected = {
        str(pair): 2 if pair in overwritten_pairs else 1 for pair in version_pairs
    }
    assert (
        collect_as_dict(lake.current(CLAIMS_STREAM), "claim_id", "amount") == expected
    )


def test_tie_breaking_is_consistent_when_delivery_spans_two_runs(lake):
    for run, amounts in enumerate(
        [{"C1": 9, "C2": 1, "C3": 5}, {"C1": 1, "C2": 9, "C3": 5}], 1
    ):
        events = (
            event(claim_id, Amount=amount) for claim_id, amount in amounts.items()
        )
        write_landing_file(
            lake,
            CLAIMS_STREAM,
            f"{3 - run}/events.json",
            to_json_lines(*events),
            landed=1,
        )
        refresh(lake, CLAIMS_STREAM, day(run))
    columns = (
        "claim_id",
        "amount",
        "ingested_at",
        "substring_index(source_path, '/', -2)",
    )
    assert rows(lake.silver(CLAIMS_STREAM).read(), *columns) == [
        ("C1", 1, day(2), "1/events.json"),
        ("C2", 1, day(1), "2/events.json"),
        ("C3", 5, day(1), "2/events.json"),
    ]


def test_member_pii_is_masked_for_non_admins(spark, lake, prefix, extract):
    backfill(lake, MEMBERS, Extract(spark, extract(members=[member()])).raw(MEMBERS))
    catalog = Catalog(lake, prefix)
    catalog.create()
    query = (
        f"SELECT email, dob, {prefix}ops.mask_email('ab') FROM {prefix}silver.members"
    )
    masked = [("a*****@example.com", date(1984, 1, 1), "a*****")]
    admin_df, *non_admin_dfs = (
        query_as_role(catalog, query, role) for role in ("admins", None, "data-science")
    )
    assert rows(admin_df) == [("ann@example.com", date(1984, 7, 19), "ab")]
    assert [rows(df) for df in (*non_admin_dfs, spark.sql(query))] == [masked] * 3
    assert rows(query_as_role(catalog, f"{query} WHERE email LIKE 'ann%'")) == []
    views = REPORTS["members_role_views"](
        spark, lake.root.path, ("data-science", "o'`dd")
    )
    assert rows(views, "email") == [("a*****@example.com",)] * 2


@pytest.mark.parametrize("layer", ["bronze", "quarantine", "silver"])
def test_refresh_recovers_from_crash_on_next_run(lake, layer):
    write_landing_file(
        lake,
        CLAIMS_STREAM,
        "a.json",
        to_json_lines(event(Amount=1), event(None)),
        landed=1,
    )
    refresh(lake, CLAIMS_STREAM, day(1))
    new_events = [event(Amount=2, EventTimestamp="2024-02-01T00:00:00"), event(None)]
    write_landing_file(
        lake, CLAIMS_STREAM, "b.json", to_json_lines(*new_events), landed=2
    )
    with crashing_at(f"/{layer}/"):
        refresh(lake, CLAIMS_STREAM, day(2))
    assert rows(lake.current(CLAIMS_STREAM), "amount") == [(1,)]

    write_landing_file(
        lake,
        CLAIMS_STREAM,
        "c.json",
        to_json_lines(event(Amount=-3, EventTimestamp="2024-03-01T00:00:00")),
        3,
    )
    refresh(lake, CLAIMS_STREAM, day(2))
    assert lake.raw(CLAIMS_STREAM).count() == 5
    audit_ts_by_file = collect_as_dict(
        lake.quarantine(CLAIMS_STREAM).read(), "source_file", "audit_ts"
    )
    assert audit_ts_by_file == {"a.json": day(1), "b.json": day(2), "c.json": day(2)}
    assert rows(lake.current(CLAIMS_STREAM), "amount") == [(2,)]


def test_compaction_between_ingest_and_refresh_does_not_drop_or_duplicate_rows(lake):
    write_landing_file(
        lake, CLAIMS_STREAM, "a.json", to_json_lines(event("C1"), event(None))
    )
    refresh(lake, CLAIMS_STREAM)
    write_landing_file(
        lake, CLAIMS_STREAM, "b.json", to_json_lines(event("C2"), event(None))
    )
    ingest(lake, CLAIMS_STREAM, day(1))
    compact_by_month(lake.bronze(CLAIMS_STREAM))
    refresh(lake, CLAIMS_STREAM)
    assert (
        lake.current(CLAIMS_STREAM).count(),
        lake.rejected(CLAIMS_STREAM).count(),
    ) == (2, 2)


def test_refresh_all_reports_failed_feed_and_refreshes_others(spark, lake, prefix):
    def run_refresh():
        return refresh_all(spark, lake.root.path, lake.as_of, prefix=prefix)

    def get_progress():
        layers = (lake.bronze, lake.quarantine, lake.silver)
        return [layer(feed).progress() for feed in FEEDS for layer in layers]

    assert run_refresh() == {}
    assert spark.table(f"{prefix}gold.claims_with_fraud_score").isEmpty()

    write_landing_file(
        lake, CLAIMS_BATCH, "sound.csv", to_claims_csv(batch_claim(amount="6000"))
    )
    write_landing_file(lake, CLAIMS_BATCH, "headless.csv", "C2,M2\n")
    write_landing_file(lake, PROVIDERS, "directory.json", to_json_lines(provider()))
    write_landing_file(
        lake, DIAGNOSES, "codes.csv", "Code,Description\nA10.1,Sample fever\n"
    )
    write_table(
        Path(lake.landing(MEMBERS).path, "snapshot.parquet"), "members", [member()]
    )
    ((failed_feed, error),) = run_refresh().items()
    assert (failed_feed, type(error)) == ("claims_batch", FailedLoadError)
    assert "headless.csv (WRONG_HEADER)" in str(error)
    columns = ("member_name", "specialty", "icd10_code_descriptions", "fraud_flag")
    assert rows(spark.table(f"{prefix}gold.claims_with_fraud_score"), *columns) == [
        ("Ann Sample", "Cardiology", "A10.1: Sample fever", "HIGH_RISK")
    ]
    assert rows(spark.table(f"{prefix}ops.members_analysts"), "email") == [
        ("a*****@example.com",)
    ]

    progress_before = get_progress()
    assert (run_refresh(), get_progress()) == ({}, progress_before)


def test_incremental_backfill_matches_full_extract(spark, lake, prefix, small_data):
    extract = Extract(spark, small_data)
    catalog = Catalog(lake, prefix)
    for feed in FEEDS:
        backfill(lake, feed, extract.raw(feed).filter("landed_at > '2024-05-01'"))
        backfill(lake, feed, extract.raw(feed))
    catalog.create()
    for name in VIEWS:
        assert_matches_sql(
            spark.table(catalog.name("gold", name)), DEFINITIONS.query(name), small_data
        )
    with settings(spark, {AS_OF_CONF_KEY: str(lake.as_of)}):
        for name in (
            "claims_enriched",
            "file_lineage_audit",
            "claim_version_history",
            "member_plan_history",
        ):
            assert_matches_sql(
                REPORTS[name](spark, lake.root.path),
                DEFINITIONS.query(name),
                small_data,
            )


def test_recreating_catalog_preserves_data(lake, prefix):
    catalog = Catalog(lake, prefix)
    catalog.create()
    write_landing_file(
        lake,
        DIAGNOSES,
        "codes.csv",
        "Code,Description\nA10,Fever\nA10,Fever\nU07,Reserved\n",
    )
    refresh(lake, DIAGNOSES)
    catalog.create()
    inventory = rows(catalog.inventory())
    assert len(inventory) == 18
    nonzero_counts = [(layer, count) for layer, _, _, count in inventory if count]
    assert nonzero_counts == [("bronze", 3), ("quarantine", 1), ("silver", 1)]


def test_rebuild_accepts_quarantined_members_once_coverage_starts(spark, lake, extract):
    snapshot = Extract(
        spark, extract(members=[member(effective_date=datetime(2025, 6, 1))])
    ).raw(MEMBERS)
    backfill(lake, MEMBERS, snapshot)
    assert (lake.current(MEMBERS).count(), lake.rejected(MEMBERS).count()) == (0, 1)
    rebuild(Lakehouse(spark, lake.root.path, date(2025, 6, 1)), MEMBERS, day(1))
    assert (lake.current(MEMBERS).count(), lake.rejected(MEMBERS).count()) == (1, 0)


def test_interleaved_quarantine_replay_and_rollback_stay_consistent(
    spark, lake, extract
):
    def make_claim(claim_id, version, amount, **overrides):
        return batch_claim(
            claim_id,
            version,
            amount=amount,
            ingest_timestamp=VERSIONS[version],
            **overrides,
        )

    def get_current_amounts():
        return collect_as_dict(lake.current(CLAIMS_BATCH), "claim_id", "amount")

    def replay():
        return rows(
            replay_quarantine(lake, CLAIMS_BATCH, BATCH_REPAIRS, day(9)),
            "claim_id",
            "outcome",
        )

    def rollback(landing_day):
        return rows(
            rollback_delivery(lake, CLAIMS_BATCH, day(landing_day)),
            "claim_id",
            "outcome",
        )

    claims = [
        make_claim("older repair", 1, "$1,000"),
        make_claim("older repair", 2, "2"),
    ]
    claims += [
        make_claim("newer repair", 1, "1"),
        make_claim("newer repair", 2, "2", status=" Paid"),
    ]
    claims += [make_claim("only repair", 2, "$2"), make_claim("hopeless", 1, "$-1")]
    claims += [make_claim("withdrawn", 3, "3"), make_claim("withdrawn repair", 3, "$3")]
    backfill(
        lake,
        CLAIMS_BATCH,
        Extract(spark, extract(claims_batch=claims)).raw(CLAIMS_BATCH),
    )

    assert rollback(3) == [("withdrawn", "REMOVED")]
    assert replay() == [("newer repair", "UPDATED"), ("only repair", "INSERTED")]
    assert replay() == []
    assert get_current_amounts() == {
        "older repair": 2,
        "newer repair": 2,
        "only repair": 2,
    }
    assert rows(lake.rejected(CLAIMS_BATCH), "claim_id", "amount") == [("hopeless", -1)]

    restored = [("newer repair", "RESTORED"), ("older repair", "RESTORED")]
    assert rollback(2) == [*restored, ("only repair", "REMOVED")]
    assert get_current_amounts() == {"older repair": 1000, "newer repair": 1}
    assert lake.raw(CLAIMS_BATCH).count() == len(claims)

    history = REPORTS["claims_as_of"](spark, lake.root.path, [day(8), day(9)])
    before_replay = [
        (day(8), "newer repair", 1),
        (day(8), "older repair", 2),
        (day(8), "withdrawn", 3),
    ]
    after_replay = [
        (day(9), f"{case} repair", 2) for case in ("newer", "older", "only")
    ]
    not_yet_rolled_back = [(day(9), "withdrawn", 3), (day(9), "withdrawn repair", 3)]
    assert (
        rows(history, "as_of", "claim_id", "amount")
        == before_replay + after_replay + not_yet_rolled_back
    )
