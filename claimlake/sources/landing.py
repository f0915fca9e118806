"""Streaming readers for landing zone file formats, producing raw text with lineage columns.

`source_file` defaults to the file name and `landed_at` to its modification time. Two optional
partition directories override them, for deliveries that are copied later or written in several parts:

    landing/claims_batch/claims_0131.csv
    landing/claims_batch/landed_at=20240131T060000Z/claims_0131.csv
    landing/claims_batch/landed_at=20240131T060000Z/source_file=claims_0131.csv/part-0.csv
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from claimlake.functions import exprs
from claimlake.sources.tables import to_ddl

LINEAGE_COLUMNS = {"source_file": "string", "landed_at": "timestamp"}
# Additional per-row lakehouse metadata: the ingestion run's timestamp and the source file path.
ORIGIN_COLUMNS = {"ingested_at": "timestamp", "source_path": "string"}
ARRIVAL_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"

_FILE_COLUMNS = (
    "_metadata.file_path AS _path",
    "_metadata.file_modification_time AS _modified",
)
_MAX_BROADCAST_FILES = 50_000


def _file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Increase `maxFileAge`: by default Spark skips files a week older than the newest one seen."""
    return spark.readStream.option("maxFileAge", "36500d")


def _partition_value_expr(name: str) -> str:
    path_suffix = f"substring_index(_path, '/{name}=', -1)"
    return f"CASE WHEN contains(_path, '/{name}=') THEN substring_index({path_suffix}, '/', 1) END"


def _unescape(expr: str) -> str:
    return f"try_url_decode(replace({expr}, '+', '%2B'))"


def _lineage_exprs() -> list[str]:
    """Build the lineage expressions. Paths are URI-encoded, and Spark escapes partition values once more."""
    partition_value = _unescape(_unescape(_partition_value_expr("source_file")))
    file_name = _unescape("substring_index(_path, '/', -1)")
    arrival_format = ARRIVAL_FORMAT.replace("'", r"\'")
    arrival_time = (
        f"try_to_timestamp({_partition_value_expr('landed_at')}, '{arrival_format}')"
    )
    return [
        f"coalesce({partition_value}, {file_name}) AS source_file",
        f"coalesce({arrival_time}, _modified) AS landed_at",
        f"{_unescape('_path')} AS source_path",
    ]


def with_lineage(df: DataFrame) -> DataFrame:
    """Replace a landing stream's file metadata with `source_file`, `landed_at` and `source_path`."""
    data_columns = (name for name in df.columns if not name.startswith("_"))
    return df.selectExpr(*data_columns, *_lineage_exprs())


def with_origin(df: DataFrame) -> DataFrame:
    """Add any missing `ORIGIN_COLUMNS` as nulls, e.g. for rows that were not read from a file."""
    missing = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in ORIGIN_COLUMNS.items()
        if name not in df.columns
    ]
    return df.selectExpr("*", *missing) if missing else df


@dataclass(frozen=True)
class JsonLines:
    """Files with one JSON object per line. Lines are ingested unparsed to preserve malformed records."""

    def stream(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream all lines, including blank ones."""
        lines_df = _file_stream_reader(spark).text(
            path, lineSep="\n", recursiveFileLookup=True
        )
        return lines_df.selectExpr("value AS raw_json", *_FILE_COLUMNS)


@dataclass(frozen=True)
class Csv:
    """CSV files with all fields read as strings. Extra fields are dropped and missing ones are null.

    `header` maps source column names to target names. `multiline` allows line breaks inside quotes,
    but prevents a file from being split across tasks.
    """

    header: Mapping[str, str]
    multiline: bool = False

    @property
    def schema(self) -> str:
        """DDL schema of the target columns, all typed as strings."""
        return to_ddl(dict.fromkeys(self.header.values(), "string"))

    @property
    def options(self) -> dict[str, str | bool]:
        """Reader options for quotes that are escaped by doubling."""
        return {"escape": '"', "multiLine": self.multiline, "recursiveFileLookup": True}

    def stream(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream all records, skipping each file's header."""
        lines_df = _file_stream_reader(spark).csv(
            path, self.schema, header=True, **self.options
        )
        return lines_df.selectExpr("*", *_FILE_COLUMNS)


@dataclass(frozen=True)
class StrictCsv(Csv):
    """CSV files loaded all-or-nothing: a wrong header or field count rejects the whole file."""

    def stream(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream all lines, including headers, as input for `inspect` and `sound_records`."""
        lines_df = _file_stream_reader(spark).csv(
            path,
            f"{self.schema}, _malformed string",
            columnNameOfCorruptRecord="_malformed",
            **self.options,
        )
        return lines_df.selectExpr(
            "*", *_FILE_COLUMNS, "_metadata.file_block_start AS _block"
        )

    @staticmethod
    def _numbered(lines_df: DataFrame) -> DataFrame:
        """Add line IDs. Tasks read blocks sequentially, so the IDs are stable across passes and retries."""
        return lines_df.selectExpr("*", "monotonically_increasing_id() AS _line")

    def inspect(self, lines_df: DataFrame) -> DataFrame:
        """Return one row per physical file with its lineage and `problem`, which is null if it is valid."""
        is_header = " AND ".join(
            f"{target} <=> '{source}'" for source, target in self.header.items()
        )
        blocks_df = (
            self._numbered(lines_df)
            .groupBy("_path", "_modified", "_block")
            .agg(
                *exprs(
                    "min(_line) AS _first",
                    f"min(_line) FILTER (WHERE {is_header}) AS _header",
                    "count(_malformed) AS _malformed",
                )
            )
        )
        problem_expr = """CASE
            WHEN NOT min_by(_first <=> _header, _block) THEN 'WRONG_HEADER'
            WHEN sum(_malformed) > 0 THEN 'WRONG_FIELD_COUNT'
        END"""
        files_df = blocks_df.groupBy("_path", "_modified").agg(
            *exprs("min_by(_first, _block) AS _header", f"{problem_expr} AS problem")
        )
        load_expr = "regexp_replace(_path, '(.*/source_file=[^/]*)/.*', '$1') AS _load"
        return files_df.selectExpr(
            "_path", "_header", load_expr, *_lineage_exprs(), "problem"
        )

    def sound_records(self, lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
        """Return the records of valid loads. A load is one file, or all parts in one `source_file=` directory.

        Unless there are too many files, their validation results are broadcast to avoid shuffling the records.
        """
        valid_files_df = files_df.join(
            files_df.filter("problem IS NOT NULL"), "_load", "left_anti"
        )
        if files_df.count() <= _MAX_BROADCAST_FILES:
            valid_files_df = F.broadcast(valid_files_df)
        records_df = (
            self._numbered(lines_df)
            .join(valid_files_df, "_path")
            .filter("_line != _header")
        )
        return records_df.selectExpr(
            *self.header.values(), *LINEAGE_COLUMNS, "source_path"
        )


@dataclass(frozen=True)
class Snapshots:
    """Full snapshots of a database table. `header` maps source column names to target names."""

    header: Mapping[str, str]

    def stream(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Stream landed Parquet files. The files of one snapshot may arrive across several runs."""
        return (
            _file_stream_reader(spark)
            .schema(schema)
            .parquet(path, recursiveFileLookup=True)
        )
