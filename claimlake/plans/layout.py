"""A clustered copy of the current claims that enables data skipping on date and provider filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimlake.datasets import Dataset, open_dataset
from claimlake.feeds.claims import CLAIM_COLUMNS
from claimlake.operators.clustering import cluster_by
from claimlake.plans.gold import current_claims
from claimlake.sources.folders import Folder
from claimlake.sources.scratch import create_scratch_path, staged
from claimlake.sources.tables import StoredTable

DEFAULT_KEYS = ("claim_date", "provider_id")
DEFAULT_MAX_FILES = 64


def cluster_claims(
    dataset: Dataset,
    folder: Folder,
    keys: Sequence[str] = DEFAULT_KEYS,
    max_files: int = DEFAULT_MAX_FILES,
) -> StoredTable:
    """Overwrite the table at `folder` with the current claims from both feeds, clustered by `keys`."""
    table = StoredTable(folder, {"feed": "string", **CLAIM_COLUMNS})
    with staged(dataset.spark, current_claims(dataset)) as claims:
        table.replace(cluster_by(claims, keys, max_files))
    return table


def claims_clustered_layout(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    max_files: int = DEFAULT_MAX_FILES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the current claims clustered by `keys`, and return each claim with its `data_file`.

    Writes to a scratch location unless `output_dir` is given, in which case reruns overwrite the table.
    """
    folder = Folder(spark, output_dir or create_scratch_path(spark, "clustered"))
    clustered = cluster_claims(
        open_dataset(spark, data_dir), folder, keys, max_files
    ).read()
    return clustered.selectExpr(
        "feed",
        "claim_id",
        "claim_date",
        "provider_id",
        "amount",
        "_metadata.file_name AS data_file",
    )
