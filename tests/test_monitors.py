"""Tests for streaming monitors with late events, redelivery, compaction and crashes."""

import shutil

import pytest

from claimlake.datasets import Extract, Lakehouse
from claimlake.feeds import CLAIMS_STREAM
from claimlake.jobs import MONITORS
from claimlake.plans.compaction import compact_by_month
from claimlake.plans.corrections import rollback_delivery
from claimlake.plans.ingest import append_deliveries
from claimlake.streaming.activity import DailyQuality
from tests.crashes import crashing_at
from tests.results import DEFINITIONS, assert_matches_sql, rows, rows_read
from tests.samples import (
    batch_claim,
    day,
    event,
    raw_line,
    member,
    provider,
    write_extract,
)


def iso_timestamp(day_number: int, time_of_day: str = "00:00:00") -> str:
    return f"{day(day_number):%Y-%m-%d}T{time_of_day}"


EVENTS = [
    # Redelivered much later, with the same timestamp in a different UTC offset.
    *[event("resent", 10, Amount=6000, EventTimestamp=iso_timestamp(5))] * 3,
    event(
        "resent",
        50,
        Amount=6000.0,
        Status="PAID",
        EventTimestamp=iso_timestamp(5, "01:00:00+01:00"),
    ),
    # A correction moves the claim to another group, leaving its original group empty.
    event(
        "moved", 10, ProviderID="P2", Status="Pending", EventTimestamp=iso_timestamp(2)
    ),
    event(
        "moved",
        20,
        ProviderID="P3",
        Status="Rejected",
        ClaimDate=None,
        EventTimestamp=iso_timestamp(3),
    ),
    # A late event merges the two sessions exactly 72 hours before and after it.
    event("bridged", 10, MemberID="M2", EventTimestamp=iso_timestamp(1)),
    event("bridged", 10, MemberID="M2", EventTimestamp=iso_timestamp(7)),
    *[event("bridged", 20, MemberID="M2", EventTimestamp=iso_timestamp(4))] * 2,
    event(
        "apart", 20, MemberID="M2", EventTimestamp=iso_timestamp(10, "00:00:00.000001")
    ),
    # Whether these claims stall depends only on the clock, which the malformed line advances.
    event("stalled", 10, Status="Submitted", EventTimestamp=iso_timestamp(6)),
    event("just in time", 50, Status="Pending", EventTimestamp=iso_timestamp(30)),
    raw_line("{oops", 60),
    event("untimed", 20, Status="Rejected", EventTimestamp=None),
    event("untimed", 50, Status="Rejected", EventTimestamp=None),
]
BATCH_CLAIMS = [
    batch_claim("bridged", 10, ingest_timestamp=iso_timestamp(11)),
    batch_claim("resent", 50, ingest_timestamp=iso_timestamp(12)),
    batch_claim("resent", 50, ingest_timestamp=iso_timestamp(12, "00:00:01")),
]
# Hand-computed results at and just past the 72, 168 and 720 hour thresholds.
BOUNDARY_CASES = {
    "member_sessions": ("member_id = 'M2'", "event_count", [1, 3]),
    "feed_match": ("claim_id = 'resent'", "ingest_timestamp", [day(12)]),
    "stalled_claims": ("true", "idle_days", [54]),
    "late_events": ("true", "newest_known", [day(7)]),
    "event_dedup": ("claim_id = 'resent'", "amount", [6000]),
    "fraud_alerts": ("true", "claim_id", ["moved", "resent", "untimed"]),
    "provider_summary": ("provider_id != 'P1'", "provider_id", ["P3"]),
    "daily_quality": ("event_day IS NULL", "rejected_count", [1]),
    "provider_velocity": ("true", "window_start", [day(1), day(4)]),
}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    dimensions = {"members": [member()], "providers": [provider()]}
    tables = {"claims_stream": EVENTS, "claims_batch": BATCH_CLAIMS, **dimensions}
    return Extract(spark, write_extract(tmp_path_factory.mktemp("history"), **tables))


def append_deliveries_until(lake, source, feeds, until):
    for feed in feeds:
        append_deliveries(
            lake,
            feed,
            source.raw(feed).filter(f"landed_at <= '{day(until)}Z'"),
            day(until),
        )


@pytest.mark.parametrize("name", MONITORS)
def test_monitor_recovers_from_mid_batch_crash(lake, history, name):
    monitor = MONITORS[name](lake, history)
    append_deliveries_until(lake, history, monitor.FEEDS, until=10)
    monitor.run()
    append_deliveries_until(lake, history, monitor.FEEDS, until=20)
    with crashing_at("/monitors/", once_published=True):
        monitor.run()
    monitor.compact()
    append_deliveries_until(lake, history, monitor.FEEDS, until=60)
    monitor.run()
    monitor.compact()
    assert not any(table.has_changes() for table in monitor.tables)
    condition, column, expected = BOUNDARY_CASES[name]
    assert rows(monitor.result().filter(condition), column) == [
        (value,) for value in expected
    ]
    assert_matches_sql(
        monitor.result(), DEFINITIONS.query(f"stream_{name}"), history.root.path
    )


@pytest.mark.parametrize(
    ("name", "amount"),
    [("provider_summary", "total_amount"), ("stalled_claims", "amount")],
)
def test_rollback_removes_delivery_from_monitor_state(
    spark, lake, extract, name, amount
):
    events = [
        event("C1", 10, Amount=1, Status="Pending", EventTimestamp=iso_timestamp(1)),
        raw_line("", 90),
    ]
    events += [
        event(claim_id, 20, Amount=9000, Status="Pending") for claim_id in ("C1", "C2")
    ]
    monitor = MONITORS[name](lake)
    append_deliveries_until(
        lake, Extract(spark, extract(claims_stream=events)), monitor.FEEDS, until=90
    )
    monitor.run()
    rollback_delivery(lake, CLAIMS_STREAM, day(20))
    monitor.run()
    assert rows(monitor.result(), amount) == [(1,)]


@pytest.mark.parametrize(
    "name", ["feed_match", "late_events", "member_sessions", "provider_velocity"]
)
def test_small_batch_does_not_rescan_history(spark, lake, extract, name):
    old_events = [
        event(f"C{n}", 30, ProviderID=f"P{n}", EventTimestamp=iso_timestamp(1 + n % 20))
        for n in range(2000)
    ]
    source = Extract(
        spark,
        extract(
            claims_stream=[
                *old_events,
                event("C1", 90, EventTimestamp=iso_timestamp(89)),
            ]
        ),
    )
    monitor = MONITORS[name](lake)
    append_deliveries_until(lake, source, monitor.FEEDS, until=30)
    monitor.run()
    append_deliveries_until(lake, source, [CLAIMS_STREAM], until=90)
    assert 0 < rows_read(spark, monitor.run) < len(old_events) / 4


@pytest.mark.parametrize(
    "starts_first", [True, False], ids=["from the start", "from compacted bronze"]
)
def test_lines_are_processed_exactly_once_across_compaction(
    lake, history, starts_first
):
    monitor = DailyQuality(lake)
    if starts_first:
        monitor.run()
    for until in (10, 60):
        append_deliveries_until(lake, history, monitor.FEEDS, until)
        compact_by_month(lake.bronze(CLAIMS_STREAM))
        monitor.run()
    assert rows(monitor.result(), "sum(line_count)") == [(len(EVENTS),)]


def test_new_monitor_does_not_require_expired_directories(
    spark, lake, history, tmp_path
):
    append_deliveries_until(lake, history, [CLAIMS_STREAM], until=60)
    bronze = lake.bronze(CLAIMS_STREAM)
    pruned_lake = Lakehouse(spark, str(tmp_path / "kept"))
    compact_by_month(bronze)
    shutil.copytree(
        bronze.location().path,
        (pruned_lake.bronze(CLAIMS_STREAM).folder / bronze.progress().name).path,
    )
    monitor = DailyQuality(pruned_lake)
    monitor.run()
    assert rows(monitor.result(), "sum(line_count)") == [(len(EVENTS),)]
