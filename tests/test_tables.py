"""Table storage tests: writes are atomic, idempotent, and never delete committed files."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from claimlake.sources.folders import Folder
from claimlake.sources.scratch import materialize, staged
from claimlake.sources.tables import AppendTable, KeyedTable, RequiredColumnError
from tests.results import rows

COLUMNS = {"id": "string", "value": "int"}


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


@pytest.fixture
def values(spark):
    return lambda values_sql: spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS (id, value)"
    ).coalesce(1)


def test_reading_missing_table_returns_empty_df_without_creating_folder(folder):
    df = KeyedTable(folder, COLUMNS, ["id"]).read()
    assert (dict(df.dtypes), df.count(), folder.exists()) == (COLUMNS, 0, False)


def test_append_is_idempotent_per_position_and_rejects_stale_positions(folder, values):
    table = AppendTable(folder, COLUMNS)
    for position in (0, 0, 1, None, 1):
        table.append(values(f"('{position}', 1)"), position)
    assert rows(table.read(), "id") == [("0",), ("1",), ("None",)]
    with pytest.raises(ValueError, match="past 0"):
        table.append(values("('stale', 1)"), 0)


def test_null_in_required_column_rejects_entire_write(folder, values):
    table = KeyedTable(folder, COLUMNS, ["id"], required=["id", "value"])
    table.replace(values("('', 1)"))
    for write in (table.replace, table.upsert):
        with pytest.raises(RequiredColumnError, match="nulls in id") as exc_info:
            write(values("('b', 2), (NULL, 3), (NULL, 4)"))
        assert exc_info.value.null_rows == {"id": 2}
    assert rows(table.read()) == [("", 1)]


def test_failed_write_leaves_table_and_folder_unchanged(folder, values):
    table = AppendTable(folder, COLUMNS)
    table.replace(values("('a', 1)"))
    entries_before = folder.names()
    with pytest.raises(PySparkException):
        table.replace(values("('b', 0)").selectExpr("id", "1 div value AS value"))
    assert (rows(table.read()), folder.names()) == ([("a", 1)], entries_before)


def test_read_snapshot_is_isolated_from_later_writes(folder, values):
    table = AppendTable(folder, COLUMNS)
    table.replace(values("('a', 1)"))
    snapshot_df = table.read()
    snapshot_path = table.location().path
    table.append(values("('b', 2)"))
    table.replace(values("('c', 3)"))
    assert (rows(snapshot_df), rows(table.read()), table.superseded()) == (
        [("a", 1)],
        [("c", 3)],
        [snapshot_path],
    )


def test_incremental_read_returns_only_new_appends_after_rewrite(folder, values):
    table = AppendTable(folder, COLUMNS)
    table.append(values("('a', 1)"))
    table.append(values("('b', 2)"))
    assert len(table.appended_since(1).inputFiles()) == 1
    table.rearrange(lambda df: df.coalesce(1), {"odd": "value % 2"})
    table.append(values("('c', 3)"))
    assert rows(table.appended_since(1)) == [("b", 2), ("c", 3)]


def test_upsert_replaces_all_rows_for_key_without_rewriting_base(folder, values):
    table = KeyedTable(folder, COLUMNS, ["id"])
    table.upsert(
        values(
            "('kept', 1), ('group', 1), ('group', 2), ('gone', 1), ('back', 1), (NULL, 1)"
        )
    )
    base_path = table.location().path
    table.upsert(
        values("('group', 3), ('group', 4), (NULL, 2)"),
        remove=values("('gone', 0), ('back', 0)"),
    )
    table.upsert(values("('back', 5), ('new', 6)"), remove=values("('new', 0)"))
    expected = [
        ("back", 5),
        ("group", 3),
        ("group", 4),
        ("kept", 1),
        ("new", 6),
        (None, 2),
    ]
    assert (rows(table.read()), table.location().path) == (expected, base_path)
    table.compact()
    assert (rows(table.read()), table.superseded()) == (expected, [base_path])


def test_accumulated_changes_trigger_auto_compaction(folder, values):
    table = KeyedTable(folder, COLUMNS, ["id"], weigh_every=2)
    for position in range(3):
        table.upsert(values(f"('a', {position})"), position)
    assert (table.location() / "changes").names() == []
    assert (rows(table.read()), table.progress().position) == ([("a", 2)], 2)


def test_small_changes_to_large_base_do_not_trigger_compaction(spark, folder, values):
    table = KeyedTable(folder, COLUMNS, ["id"], weigh_every=1)
    table.upsert(spark.range(5000).selectExpr("md5(string(id)) AS id", "0 AS value"))
    table.upsert(values("('a', 1)"))
    assert (table.read().count(), table.superseded()) == (5001, [])


def test_materialize_uses_shared_scratch_dir_and_staged_files_are_cleaned_up(spark):
    materialized_file = materialize(spark.range(3)).inputFiles()[0]
    with staged(spark, spark.range(3)) as staged_df:
        staged_file = staged_df.inputFiles()[0]
    assert spark.conf.get("spark.checkpoint.dir", "claimlake-") in materialized_file
    assert [
        Path(file.removeprefix("file:")).exists()
        for file in (materialized_file, staged_file)
    ] == [True, False]
