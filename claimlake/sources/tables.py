"""Parquet tables with atomic, idempotent writes.

Each write goes to a staging directory and is committed with a single rename:

    <table>/v00000007_p12/base/                   the table as of the last rewrite
    <table>/v00000007_p12/changes/v00000008_p13/  rows appended or upserted since

`v` is the table version, incremented on each write. `p` is the committed source position, such as
a micro-batch ID, which lets a retried job detect that its write already succeeded. Committed files
are never modified or deleted, so a DataFrame is a snapshot of the table at read time. A table
supports one writer at a time and requires a file system with atomic renames.

The base may be partitioned, e.g. by month, and a rewrite may replace only some partitions. Each is
then read from the latest rewrite that contains it, back to the full rewrite marked by `_since=<v>`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from claimlake.sources.folders import Folder, OwnedFolder

Columns = Mapping[str, str]

# A row group cannot be split across tasks, and expands to roughly 20x its size in memory.
ROW_GROUP_BYTES = 16 * 2**20
FILE_OPTIONS = {"parquet.block.size": ROW_GROUP_BYTES}

_STAGING = "_staging"
_SINCE_PREFIX = "_since="


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


class RequiredColumnError(ValueError):
    """A write had nulls in required columns. `null_rows` maps each such column to its null count."""

    def __init__(self, path: str, null_rows: Mapping[str, int]):
        details = ", ".join(
            f"{name} ({count} rows)" for name, count in null_rows.items()
        )
        super().__init__(f"{path} refuses nulls in {details}")
        self.null_rows = dict(null_rows)


class Progress(NamedTuple):
    """A table's version (its number of commits) and its committed source position."""

    version: int = 0
    position: int = -1

    @property
    def name(self) -> str:
        """The commit directory name for this version and position."""
        return f"v{self.version:08d}_p{self.position}"


def _list_commits(folder: Folder) -> list[Progress]:
    matches = (re.fullmatch(r"v(\d+)_p(-?\d+)", name) for name in folder.names())
    return sorted(Progress(int(match[1]), int(match[2])) for match in matches if match)


class StoredTable:
    """A typed table written by full overwrite. A null in a `required` column fails the write."""

    def __init__(self, folder: Folder, columns: Columns, required: Sequence[str] = ()):
        self.spark = folder.spark
        self.folder = folder
        self.columns = dict(columns)
        self.required = tuple(required)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        location = self.location()
        for subdir in ("base", "changes"):
            (location / subdir).create()

    def _last_rewrite(self) -> Progress:
        return max(_list_commits(self.folder), default=Progress())

    def location(self) -> Folder:
        """Return the directory that holds the table's current files."""
        return self.folder / self._last_rewrite().name

    def superseded(self) -> list[str]:
        """List the directories of earlier rewrites and aborted writes, which a retention policy may expire."""
        uncommitted = [
            name for name in self.folder.names() if name.startswith(_STAGING)
        ]
        return [(self.folder / name).path for name in self._replaced() + uncommitted]

    def _replaced(self) -> list[str]:
        return [commit.name for commit in _list_commits(self.folder)[:-1]]

    def progress(self) -> Progress:
        """Return the version and source position of the latest commit."""
        rewrite = self._last_rewrite()
        return max(
            _list_commits(self.folder / rewrite.name / "changes"), default=rewrite
        )

    def has_changes(self) -> bool:
        """Return whether anything was appended or upserted since the last rewrite."""
        return bool(_list_commits(self.location() / "changes"))

    def _scan(self, folders: Sequence[Folder], **metadata_columns: str) -> DataFrame:
        """Read `folders`. With none, the plan is known to be empty, so joins against it are optimized away."""
        reader = self.spark.read.schema(to_ddl({**self.columns, **metadata_columns}))
        df = reader.parquet(
            *(folder.path for folder in folders), recursiveFileLookup=True
        )
        return df if folders else df.limit(0)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        return self._scan(
            [self.folder / commit.name for commit in _list_commits(self.folder)[-1:]]
        )

    def replace(
        self,
        df: DataFrame,
        position: int | None = None,
        folder_by: Columns | None = None,
    ) -> None:
        """Overwrite the table with `df`, unless `position` is already committed.

        `folder_by` maps partition column names to the SQL expressions that compute them.
        """
        if commit := self._next_write(position):
            self._publish_base(
                self._dealt(self._typed(df, commit)), commit, folder_by or {}
            )

    def _next_write(self, position: int | None) -> Progress | None:
        latest = self.progress()
        if position is None:
            return Progress(latest.version + 1, latest.position)
        if position < latest.position:
            raise ValueError(
                f"{self.folder.path} is at position {latest.position}, past {position}"
            )
        return (
            Progress(latest.version + 1, position)
            if position > latest.position
            else None
        )

    def _typed(self, df: DataFrame, commit: Progress) -> DataFrame:
        casts = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts, f"{commit.version}L AS _version")

    def _dealt(self, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Hook for subclasses to repartition a new base before it is written."""
        return df

    def _publish_changes(self, df: DataFrame, commit: Progress) -> None:
        self.create()
        with OwnedFolder(self.folder, _STAGING) as staging:
            output_dir = staging / commit.name
            self._write_files(df, output_dir, {})
            output_dir.move_to(self.location() / "changes" / commit.name)

    def _publish_base(
        self, df: DataFrame, commit: Progress, folder_by: Columns, *markers: str
    ) -> None:
        with OwnedFolder(self.folder, _STAGING) as staging:
            self._write_base(df, staging / "base", folder_by)
            for name in ("changes", *markers):
                (staging / name).create()
            staging.move_to(self.folder / commit.name)

    def _write_base(
        self, df: DataFrame, output_dir: Folder, folder_by: Columns
    ) -> None:
        self._write_files(df, output_dir, folder_by)

    def _write_files(
        self, df: DataFrame, output_dir: Folder, folder_by: Columns
    ) -> None:
        if folder_by:
            df = df.selectExpr(
                "*", *(f"{expr} AS {name}" for name, expr in folder_by.items())
            )
        df.write.options(**FILE_OPTIONS).parquet(
            output_dir.path, partitionBy=list(folder_by) or None
        )
        self._refuse_nulls(output_dir)

    def _refuse_nulls(self, output_dir: Folder) -> None:
        """Raise on nulls in required columns. Parquet statistics let the scan skip null-free row groups."""
        if not self.required:
            return
        any_null = " OR ".join(f"{name} IS NULL" for name in self.required)
        count_exprs = (f"count_if({name} IS NULL) AS {name}" for name in self.required)
        null_counts = (
            self._scan([output_dir]).filter(any_null).selectExpr(*count_exprs).first()
        )
        if any(null_counts):
            null_rows = {
                name: count for name, count in null_counts.asDict().items() if count
            }
            raise RequiredColumnError(self.folder.path, null_rows)


class AppendTable(StoredTable):
    """A table that supports appends and incremental reads."""

    def _last_whole_rewrite(self) -> int:
        rewrite = self._last_rewrite()
        markers = [
            name
            for name in (self.folder / rewrite.name).names()
            if name.startswith(_SINCE_PREFIX)
        ]
        return (
            int(markers[0].removeprefix(_SINCE_PREFIX)) if markers else rewrite.version
        )

    def _base_parts(self) -> dict[str, str]:
        """Map each base partition or file name to its path relative to the table root."""
        min_version = self._last_whole_rewrite()
        bases = [
            f"{commit.name}/base"
            for commit in _list_commits(self.folder)
            if commit.version >= min_version
        ]
        entries = (
            (base, name) for base in bases for name in (self.folder / base).names()
        )
        return {
            name: f"{base}/{name}"
            for base, name in entries
            if not name.startswith(("_", "."))
        }

    def _kept(self) -> list[str]:
        """List the base partitions retained from earlier rewrites."""
        rewrite = self._last_rewrite()
        if not rewrite.version or self._last_whole_rewrite() == rewrite.version:
            return []
        return [
            part
            for part in self._base_parts().values()
            if not part.startswith(f"{rewrite.name}/")
        ]

    def _replaced(self) -> list[str]:
        retained = self._kept()

        def find_unreferenced_paths(path: str) -> list[str]:
            if not any(part.startswith(f"{path}/") for part in retained):
                return [] if path in retained else [path]
            names = (
                name
                for name in (self.folder / path).names()
                if not name.startswith(("_", "."))
            )
            return [
                subpath
                for name in names
                for subpath in find_unreferenced_paths(f"{path}/{name}")
            ]

        return [
            path
            for rewrite in super()._replaced()
            for path in find_unreferenced_paths(rewrite)
        ]

    def _folders(self) -> list[Folder]:
        current = [commit.name for commit in _list_commits(self.folder)[-1:]]
        return [self.folder / part for part in current + self._kept()]

    def pattern(self) -> Folder:
        """Return a glob pattern that matches all of the table's current directories."""
        retained = self._kept()
        return (
            self.folder / f"{{{','.join([self._last_rewrite().name, *retained])}}}"
            if retained
            else self.location()
        )

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        return self._scan(self._folders())

    def append(self, df: DataFrame, position: int | None = None) -> None:
        """Append `df`, unless `position` is already committed."""
        if commit := self._next_write(position):
            self._publish_changes(self._typed(df, commit), commit)

    def appended_since(self, version: int) -> DataFrame:
        """Return the rows appended after `version`. Older files are skipped unless compacted since."""
        rewrite = self._last_rewrite()
        if rewrite.version > max(version, 0):
            folders = self._folders()
        else:
            changes_dir = self.folder / rewrite.name / "changes"
            folders = [
                changes_dir / commit.name
                for commit in _list_commits(changes_dir)
                if commit.version > version
            ]
        df = self._scan(folders, _version="bigint")
        return df.filter(f"_version > {version}").drop("_version")

    def last_appended(self) -> DataFrame:
        """Return the rows appended by the latest commit."""
        return self.appended_since(self.progress().version - 1)

    def stream(self, state_dir: Folder) -> DataFrame:
        """Stream each row once: the reader's initial base snapshot and all subsequent appends.

        `state_dir` is private to the reader and records that snapshot. Later bases contain no new rows.
        """
        if not _list_commits(state_dir):
            with OwnedFolder(state_dir, _STAGING) as staging:
                staging.create()
                for part in self._kept():
                    (staging / part.replace("/", "+", 2)).create()
                staging.move_to(state_dir / self._last_rewrite().name)
        (start_commit,) = _list_commits(state_dir)
        retained = [
            name.replace("+", "/", 2)
            for name in (state_dir / start_commit.name).names()
        ]
        base_paths = ",".join([f"{start_commit.name}/base", *retained])
        reader = self.spark.readStream.schema(
            to_ddl({**self.columns, "_version": "bigint"})
        )
        df = reader.parquet(
            f"{self.folder.path}/{{{base_paths},v*/changes/v*}}",
            recursiveFileLookup=True,
        )
        predicate = f"_version > {start_commit.version} OR _metadata.file_path RLIKE '/v[0-9]+_p-?[0-9]+/base/'"
        return df.filter(predicate).drop("_version")

    def rearrange(
        self, layout: Callable[[DataFrame], DataFrame], folder_by: Columns
    ) -> None:
        """Rewrite the table, applying `layout` to filter and repartition its rows."""
        df = self._scan(self._folders(), _version="bigint")
        self._publish_base(layout(df), self._next_write(None), folder_by)

    def absorb_appends(
        self,
        layout: Callable[[DataFrame], DataFrame],
        partition_col: str,
        date_expr: str,
    ) -> None:
        """Compact appends into partitions by `date_expr`, rewriting only partitions that have new rows.

        A base not yet partitioned this way is fully rewritten. Partition values are dates, so their number is bounded.
        """
        parts = self._base_parts()
        if not all(part.startswith(f"{partition_col}=") for part in parts):
            self.rearrange(layout, {partition_col: date_expr})
        elif self.has_changes():
            changes_dir = self.location() / "changes"
            dir_name_expr = f"'{partition_col}=' || coalesce(string({date_expr}), '__HIVE_DEFAULT_PARTITION__')"
            changed_parts = (
                self._scan([changes_dir]).selectExpr(dir_name_expr).distinct().collect()
                if parts
                else []
            )
            input_dirs = [
                changes_dir,
                *(
                    self.folder / parts[part]
                    for (part,) in changed_parts
                    if part in parts
                ),
            ]
            df = self._scan(input_dirs, _version="bigint")
            marker = f"{_SINCE_PREFIX}{self._last_whole_rewrite()}"
            self._publish_base(
                layout(df), self._next_write(None), {partition_col: date_expr}, marker
            )


class KeyedTable(StoredTable):
    """A merge-on-read table that supports upserts by key without a full rewrite.

    Every `weigh_every` writes, the table is compacted if the changes have reached 10% of the base's
    size. This keeps the cost of rewrites proportional to the volume of changes.
    """

    CHANGE_COLUMNS = {"_version": "bigint", "_removed": "boolean"}
    _SAME_KEY = "<=>"

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        key: Sequence[str],
        required: Sequence[str] = (),
        weigh_every: int = 20,
    ):
        super().__init__(folder, columns, required)
        self.key = tuple(key)
        self.weigh_every = weigh_every

    def overlay_sql(self) -> str:
        """Return the merge-on-read query over the relations `{base}` and `{changes}`."""
        select_list = ", ".join(self.columns)
        join_condition = " AND ".join(
            f"old.{name} {self._SAME_KEY} new.{name}" for name in self.key
        )
        window_spec = f"PARTITION BY {', '.join(self.key)} ORDER BY _version DESC"
        return f"""
            SELECT {select_list} FROM {{base}} old LEFT ANTI JOIN {{changes}} new ON {join_condition}
            UNION ALL
            SELECT {select_list} FROM (SELECT *, rank() OVER ({window_spec}) AS _age FROM {{changes}})
            WHERE _age = 1 AND _removed IS NULL
        """

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        location = self.location()
        base_df = (
            self._read_base(location / "base") if location.exists() else self._scan([])
        )
        if not _list_commits(location / "changes"):
            return base_df
        changes_df = self._scan([location / "changes"], **self.CHANGE_COLUMNS)
        return self.spark.sql(self.overlay_sql(), base=base_df, changes=changes_df)

    def _read_base(self, base_dir: Folder) -> DataFrame:
        return self._scan([base_dir])

    def upsert(
        self,
        df: DataFrame,
        position: int | None = None,
        remove: DataFrame | None = None,
        grouped: bool = False,
    ) -> None:
        """Insert or replace the rows for every key in `df`, unless `position` is already committed.

        Keys found only in `remove` are deleted. It must contain the key and required columns.
        `grouped` indicates that `df` is already shuffled by key, so the first write can reuse that shuffle.
        """
        commit = self._next_write(position)
        if commit is None:
            return
        changes_df = self._typed(df, commit)
        if commit.version == 1:
            self._publish_base(self._dealt(changes_df, grouped), commit, {})
            return
        if remove is not None:
            column_names = dict.fromkeys(self.key + self.required)
            tombstones_df = remove.selectExpr(
                *column_names, f"{commit.version}L AS _version", "true AS _removed"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._publish_changes(changes_df, commit)
        if (commit.version - self._last_rewrite().version) % self.weigh_every == 0:
            location = self.location()
            if (location / "changes").size() * 10 >= (location / "base").size():
                self.compact()

    def compact(self) -> None:
        """Merge the changes into the base, so that reads are a plain scan again."""
        if self.has_changes():
            self.replace(self.read())
