"""Compaction is incremental: month partitions with no new rows are not rewritten."""

import shutil

import pytest

from claimlake.datasets import Lakehouse
from claimlake.feeds import CLAIMS_STREAM
from claimlake.plans.catalog import Catalog
from claimlake.plans.compaction import compact_by_month
from claimlake.sources.landing import with_origin
from claimlake.streaming.activity import DailyQuality
from tests.crashes import crashing_at
from tests.results import rows


def land_monthly_lines(lake, *months):
    """Append one bronze row for each given month, with the month number as its `raw_json`."""
    lines_df = (
        lake.spark.range(1)
        .selectExpr(f"explode(array({', '.join(map(str, months))})) AS n")
        .selectExpr(
            "string(n) AS raw_json",
            "'a.json' AS source_file",
            "make_timestamp(2024, n, 9, 0, 0, 0) AS landed_at",
        )
    )
    lake.bronze(CLAIMS_STREAM).append(with_origin(lines_df))


def collect_months(lines_df):
    return [month for (month,) in rows(lines_df, "int(raw_json)")]


@pytest.fixture
def bronze(lake):
    """Return a bronze table with January in the first compaction's output and February and March in the second's."""
    table = lake.bronze(CLAIMS_STREAM)
    for months in ((1, 2), (2, 3)):
        land_monthly_lines(lake, *months)
        compact_by_month(table)
    return table


def test_only_months_with_new_rows_are_rewritten(lake, bronze):
    before = set(bronze.read().inputFiles())
    version = bronze.progress().version
    compact_by_month(bronze)
    assert bronze.progress().version == version
    land_monthly_lines(lake, 3, 4)
    with crashing_at("/bronze/"):
        compact_by_month(bronze)
    compact_by_month(bronze)
    after = set(bronze.read().inputFiles())
    assert sorted(file.split("/")[-2] for file in before & after) == [
        f"month_start=2024-0{n}-01" for n in (1, 2)
    ]
    assert (len(after), collect_months(bronze.read())) == (4, [1, 2, 2, 3, 3, 4])
    assert collect_months(bronze.appended_since(version)) == [3, 4]
    assert collect_months(bronze.appended_since(0)) == collect_months(bronze.read())


def test_compaction_handles_empty_appends_and_null_months(lake, bronze):
    for _ in range(2):
        land_monthly_lines(lake, "int(NULL)")
        compact_by_month(bronze)
    bronze.append(bronze.read().limit(0))
    compact_by_month(bronze)
    assert (bronze.has_changes(), collect_months(bronze.read())) == (
        False,
        [1, 2, 2, 3, None, None],
    )


def test_superseded_paths_cover_exactly_the_unreferenced_files(spark, bronze, tmp_path):
    expired = bronze.superseded()
    pruned = Lakehouse(spark, str(tmp_path / "left")).bronze(CLAIMS_STREAM)
    shutil.copytree(
        bronze.folder.path,
        pruned.folder.path,
        ignore=lambda src, names: [n for n in names if f"{src}/{n}" in expired],
    )
    assert (collect_months(pruned.read()), pruned.superseded()) == ([1, 2, 2, 3], [])
    assert len(list((tmp_path / "left").rglob("*.parquet"))) == 3


def test_compaction_does_not_restore_month_dropped_by_full_rewrite(lake, bronze):
    bronze.rearrange(lambda df: df.filter("raw_json != '1'"), {})
    for month in (4, 5):
        land_monthly_lines(lake, month)
        compact_by_month(bronze)
    assert collect_months(bronze.read()) == [2, 2, 3, 4, 5]


def test_catalog_and_new_monitor_read_each_month_exactly_once(
    spark, lake, bronze, prefix
):
    catalog = Catalog(lake, prefix)
    monitor = DailyQuality(lake)
    catalog.create()
    monitor.run()
    assert collect_months(spark.table(f"{prefix}bronze.claims_stream")) == [1, 2, 2, 3]
    land_monthly_lines(lake, 1)
    compact_by_month(bronze)
    land_monthly_lines(lake, 4)
    catalog.follow(CLAIMS_STREAM)
    monitor.run()
    assert collect_months(spark.table(f"{prefix}bronze.claims_stream")) == [
        1,
        1,
        2,
        2,
        3,
        4,
    ]
    assert rows(monitor.result(), "sum(line_count)") == [(6,)]
