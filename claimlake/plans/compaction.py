"""Compaction of the small files that frequent appends leave in bronze and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.clock import utc_month
from claimlake.operators import aggregate
from claimlake.operators.joins import lookup
from claimlake.sources.scratch import materialize
from claimlake.sources.tables import AppendTable

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

_MONTH = utc_month("landed_at")


def _plan_files(df: DataFrame, file_bytes: int) -> DataFrame:
    """Compute the output file count and first file index for each month.

    Each input file's size is prorated across the months it contains. Small files are mostly
    overhead, so a file's size is capped at the size of its uncompressed content.
    """
    row_bytes_expr = " + ".join(
        f"coalesce(octet_length({name}), 0)" if data_type == "string" else "8"
        for name, data_type in df.dtypes
    )
    prorated_sizes = aggregate(
        df,
        [
            f"{_MONTH} AS _month",
            "_metadata.file_path AS path",
            "_metadata.file_size AS size",
        ],
        content=f"sum({row_bytes_expr})",
    ).selectExpr(
        "_month",
        "content * least(1, size / sum(content) OVER (PARTITION BY path)) AS size",
    )
    file_counts = aggregate(
        prorated_sizes,
        ["_month"],
        _files=f"int(greatest(1, round(sum(size) / {file_bytes})))",
    )
    return file_counts.selectExpr(
        "*", "sum(_files) OVER (ORDER BY _month) - _files AS _first"
    )


def compact_by_month(table: AppendTable, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
    """Rewrite a table partitioned by landing month, with a target file size of `file_bytes`.

    Rows are unchanged and the old files remain readable. Large months are written by multiple
    tasks. Months with no new rows since their last compaction are neither read nor rewritten.
    """

    def repartition_by_output_file(df: DataFrame) -> DataFrame:
        plan = materialize(_plan_files(df, file_bytes))
        (total_files,) = plan.selectExpr("sum(_files)").first()
        with_row_ids = df.selectExpr(
            "*", f"{_MONTH} AS _month", "monotonically_increasing_id() AS _row"
        )
        file_index = F.expr("int(_first + pmod(xxhash64(_row), _files))")
        partitioned = lookup(
            with_row_ids, plan, "_month", null_safe=True
        ).repartitionById(total_files or 1, file_index)
        return partitioned.selectExpr(*df.columns)

    table.absorb_appends(repartition_by_output_file, "month_start", _MONTH)


def monthly_layout(bronze: AppendTable) -> DataFrame:
    """Summarise row counts, text bytes and file counts by landing month for a JSON feed's bronze table."""
    file_stats = aggregate(
        bronze.read(),
        [f"{_MONTH} AS month_start", "source_file", "_metadata.file_path AS path"],
        lines="count(*)",
        size="sum(octet_length(raw_json))",
    )
    return aggregate(
        file_stats,
        ["month_start"],
        row_count="sum(lines)",
        source_files="count(DISTINCT source_file)",
        text_bytes="sum(size)",
        stored_files="count(DISTINCT path)",
    )
