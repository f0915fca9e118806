"""Member erasure: what is deleted, what is retained, and that reloads do not undo it. All members are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimlake.datasets import ERASURE_COUNTS, Extract
from claimlake.feeds import CLAIMS_BATCH, MEMBERS
from claimlake.plans.erasure import (
    erase_members,
    members_erasure,
    superseded_member_folders,
)
from claimlake.plans.refresh import backfill, refresh
from claimlake.sources.folders import Folder, OwnedFolder
from tests.crashes import crashing_at
from tests.results import rows, settings
from tests.samples import batch_claim, day, member, write_table

SNAPSHOTS = [
    *[member(" M1 ", landed=1)] * 2,
    member("M1", landed=2, gender="?"),
    *(member(member_id, landed=3) for member_id in ("m1", "M2", None)),
]
CLAIMS = [batch_claim("C1"), batch_claim("C2"), batch_claim("C3", member_id=" M1 ")]


@pytest.fixture
def source(spark, lake, extract):
    data = Extract(spark, extract(members=SNAPSHOTS, claims_batch=CLAIMS))
    for feed in (MEMBERS, CLAIMS_BATCH):
        backfill(lake, feed, data.raw(feed))
    return data


def erase(lake, *member_ids):
    ids_sql = ", ".join(
        "NULL" if member_id is None else f"'{member_id}'" for member_id in member_ids
    )
    return rows(
        erase_members(
            lake,
            lake.spark.sql(f"SELECT explode(array({ids_sql})) AS member_id"),
            day(10),
        )
    )


def read_member_tables(lake, condition="true"):
    return [
        rows(table(MEMBERS).read().filter(condition))
        for table in (lake.bronze, lake.quarantine, lake.silver)
    ]


def find_files_with_member(root, member_id):
    files = Path(root).glob("*/members/**/*.parquet")
    return [
        str(file)
        for file in files
        if member_id in str(pq.read_table(file)["member_id"].to_pylist())
    ]


def test_erasure_deletes_only_requested_members_and_is_idempotent(lake, source):
    other_members = read_member_tables(lake, "NOT trim(member_id) <=> 'M1'")
    assert erase(lake, "M1 ", "M1", "M9", None) == [
        ("M1", 3, 1, 1, 2),
        ("M9", 0, 0, 0, 0),
    ]
    assert read_member_tables(lake) == other_members and all(other_members)
    assert lake.current(CLAIMS_BATCH).count() == 3
    assert lake.erasures().read().columns == ["member_id", *ERASURE_COUNTS, "erased_at"]

    stale_files = find_files_with_member(lake.root.path, "M1")
    superseded_dirs = tuple(superseded_member_folders(lake))
    assert stale_files and all(file.startswith(superseded_dirs) for file in stale_files)

    progress = lake.bronze(MEMBERS).progress()
    assert erase(lake, "M1") == [("M1", 0, 0, 0, 2)]
    assert lake.bronze(MEMBERS).progress() == progress


def test_only_post_erasure_snapshot_restores_member(lake, source):
    def land_snapshot(landed):
        write_table(
            Path(lake.landing(MEMBERS).path) / f"{landed}.parquet",
            "members",
            [member(landed=landed)],
        )
        refresh(lake, MEMBERS)

    erase(lake, "M1")
    backfill(lake, MEMBERS, source.raw(MEMBERS))
    land_snapshot(9)
    assert read_member_tables(lake, "trim(member_id) = 'M1'") == [[], [], []]
    land_snapshot(11)
    assert rows(lake.current(MEMBERS).filter("member_id = 'M1'"), "landed_at") == [
        (day(11),)
    ]


def test_refresh_completes_erasure_that_crashed_after_bronze_commit(lake, source):
    with crashing_at("/bronze/", once_published=True):
        erase(lake, "M1")
    refresh(lake, MEMBERS)
    assert read_member_tables(lake, "trim(member_id) = 'M1'") == [[], [], []]
    assert rows(lake.erasures().read()) == [("M1", 3, 1, 1, 2, day(10))]


def test_scratch_copy_retains_no_files_with_erased_member(spark, extract, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            audit_df = members_erasure(
                spark, extract(members=SNAPSHOTS, claims_batch=CLAIMS)
            )
    assert rows(audit_df) == [("M1", 3, 1, 1, 2)]
    (scratch_dir,) = (tmp_path / "shared").glob("erasure-*")
    assert find_files_with_member(scratch_dir, "M2") and not find_files_with_member(
        scratch_dir, "M1"
    )


def test_owned_folder_rejects_removal_of_outside_paths(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with OwnedFolder(Folder(spark, tmp_path), "own") as folder:
        for path in (
            tmp_path / "theirs",
            f"{folder.path}/../theirs",
            f"{folder.path}-other",
            folder.path,
        ):
            with pytest.raises(ValueError, match="does not lie in"):
                folder.remove_part(str(path))
    assert (tmp_path / "theirs").exists()
