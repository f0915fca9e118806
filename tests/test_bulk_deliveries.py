"""Bulk loads reach silver with minimal shuffles and writes, and give the same results as small loads."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimlake.datasets import Extract
from claimlake.feeds import CLAIMS_BATCH, CLAIMS_STREAM
from claimlake.feeds.claims import BATCH_HEADER
from claimlake.operators import versions
from claimlake.plans.ingest import append_deliveries, ingest
from claimlake.plans.refresh import backfill, promote, refresh
from tests.results import (
    collect_as_dict,
    bytes_shuffled,
    rows,
    rows_shuffled,
    rows_written,
    settings,
)
from tests.samples import batch_claim, day, event, to_json_lines, write_landing_file


def test_large_delivery_is_shuffled_and_written_once(spark, lake, extract):
    row_count = 250_000
    raw_df = Extract(
        spark, extract(claims_batch=[batch_claim("C1", 10), batch_claim("C1", 11)])
    ).raw(CLAIMS_BATCH)
    backfill(lake, CLAIMS_BATCH, raw_df.filter("source_file = 'claims_10.csv'"))
    ids_df = spark.range(row_count).selectExpr("'C' || id AS claim_id")
    delivery_df = ids_df.crossJoin(
        raw_df.filter("source_file = 'claims_11.csv'").drop("claim_id")
    )
    append_deliveries(lake, CLAIMS_BATCH, delivery_df, day(12))

    def promote_and_assert_single_shuffle():
        assert (
            rows_shuffled(spark, lambda: promote(lake, CLAIMS_BATCH, day(12)))
            < row_count * 1.1
        )

    assert rows_written(spark, promote_and_assert_single_shuffle) == row_count - 1
    assert rows(
        lake.current(CLAIMS_BATCH),
        "count(*)",
        "count_if(source_file = 'claims_10.csv')",
    ) == [(row_count, 1)]


@pytest.mark.parametrize("landed, tied_amount", [(9, 1), (10, 1), (11, 5)])
def test_bulk_upsert_handles_late_split_and_new_deliveries(
    lake, monkeypatch, landed, tied_amount
):
    monkeypatch.setattr(versions, "BULK_ROWS", 1)
    existing = [
        event(name, Amount=5) for name in ("older", "tied", "newer", "untouched")
    ]
    write_landing_file(lake, CLAIMS_STREAM, "first.json", to_json_lines(*existing), 10)
    refresh(lake, CLAIMS_STREAM)
    hours = {"older": 7, "tied": 8, "newer": 9, "unseen": 8}
    incoming = [
        event(name, Amount=1, EventTimestamp=f"2024-01-05T0{hour}:00:00")
        for name, hour in hours.items()
    ]
    write_landing_file(
        lake, CLAIMS_STREAM, "second.json", to_json_lines(*incoming), landed
    )
    refresh(lake, CLAIMS_STREAM)
    expected = {
        "older": 5,
        "tied": tied_amount,
        "newer": 1,
        "unseen": 1,
        "untouched": 5,
    }
    assert (
        collect_as_dict(lake.current(CLAIMS_STREAM), "claim_id", "amount") == expected
    )


def make_bulk_delivery(spark, num_claims, landed_seconds):
    """Build a delivery with one synthetic event for each of `num_claims` claims."""
    json_prefix, json_suffix = to_json_lines(event("<id>")).strip().split("<id>")
    return spark.range(num_claims).selectExpr(
        f"'{json_prefix}C' || id || '{json_suffix}' AS raw_json",
        f"'events_{landed_seconds}.json' AS source_file",
        f"timestamp_seconds({landed_seconds}) AS landed_at",
    )


def test_bulk_events_are_shuffled_and_written_once_in_initial_and_incremental_loads(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(versions, "BULK_ROWS", 1000)
    shuffled_row_counts = []

    def promote_and_record_shuffle():
        shuffled_row_counts.append(
            rows_shuffled(spark, lambda: promote(lake, CLAIMS_STREAM, day(12)))
        )

    append_deliveries(lake, CLAIMS_STREAM, make_bulk_delivery(spark, 1000, 1), day(12))
    assert rows_written(spark, promote_and_record_shuffle) == 1000
    append_deliveries(
        lake, CLAIMS_STREAM, make_bulk_delivery(spark, 20_000, 2), day(12)
    )
    assert rows_written(spark, promote_and_record_shuffle) == 19_000
    assert shuffled_row_counts[0] < 1100 and shuffled_row_counts[1] < 22_000
    assert rows(
        lake.current(CLAIMS_STREAM),
        "count(*)",
        "count_if(source_file = 'events_1.json')",
    ) == [(20_000, 1000)]
    assert rows(
        lake.current(CLAIMS_STREAM).filter("claim_id = 'C7'"), "source_file"
    ) == [("events_1.json",)]


def test_deduplicating_raw_lines_gives_same_rows_with_smaller_shuffle(spark):
    valid_df = CLAIMS_STREAM.valid(
        make_bulk_delivery(spark, 3000, 1).union(make_bulk_delivery(spark, 5000, 2))
    )
    from_lines_df = CLAIMS_STREAM.silver_rows_of_lines(valid_df)
    from_fields_df = CLAIMS_STREAM.silver_rows(valid_df)
    assert rows(from_lines_df) == rows(from_fields_df)
    assert bytes_shuffled(spark, from_lines_df.collect) < bytes_shuffled(
        spark, from_fields_df.collect
    )


def test_initial_load_writes_one_file_per_bucket(spark, lake, monkeypatch):
    monkeypatch.setattr(versions, "BULK_ROWS", 1)
    with settings(
        spark,
        {
            "spark.claimlake.buckets": "17",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        backfill(lake, CLAIMS_STREAM, make_bulk_delivery(spark, 1000, 1))
    assert len(lake.current(CLAIMS_STREAM).inputFiles()) == 17


def test_large_file_is_compressed_and_read_by_multiple_tasks(spark, lake, monkeypatch):
    # The lines are synthetic high-entropy data that compresses to about 40 MB.
    raw_df = spark.range(0, 150_000, numPartitions=1).selectExpr(
        "array_join(transform(sequence(1, 4), part -> sha2(part || ':' || id, 512)), '') AS raw_json",
        "'events.json' AS source_file",
        "timestamp_seconds(1) AS landed_at",
    )
    bronze = lake.bronze(CLAIMS_STREAM)
    partition_ids = []
    monkeypatch.setattr(
        "claimlake.plans.refresh.promote",
        lambda *_: partition_ids.extend(rows(bronze.read(), "spark_partition_id()")),
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        backfill(lake, CLAIMS_STREAM, raw_df)
    (parquet_file,) = Path(bronze.folder.path).rglob("*.parquet")
    assert len(partition_ids) == 150_000 and len(set(partition_ids)) > 1
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_strict_ingest_does_not_shuffle_records_when_auto_broadcast_is_disabled(
    spark, lake
):
    records = (f"C{i}" + "," * (len(BATCH_HEADER) - 1) for i in range(1000))
    write_landing_file(
        lake,
        CLAIMS_BATCH,
        "claims.csv",
        "\n".join([",".join(BATCH_HEADER), *records]),
        10,
    )
    assert lake.raw(CLAIMS_BATCH).count() == 0
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows_shuffled(spark, lambda: ingest(lake, CLAIMS_BATCH, day(12))) < 100
    assert lake.raw(CLAIMS_BATCH).count() == 1000
