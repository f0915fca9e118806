"""Row-level lineage for the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.datasets import Lakehouse
from claimlake.feeds import FEEDS
from claimlake.operators import union_all


def row_lineage(lake: Lakehouse) -> DataFrame:
    """Return each silver row's source file, path, landing and ingestion times. Members have no source file."""
    silver_df = union_all(
        lake.silver(feed)
        .read()
        .selectExpr(f"'{feed.name}' AS feed", f"{feed.key} AS record_key", "*")
        for feed in FEEDS
    )
    return silver_df.selectExpr(
        "feed", "record_key", "source_file", "source_path", "landed_at", "ingested_at"
    )
