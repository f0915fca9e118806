"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet. They survive executor loss, truncate the
lineage of iterative jobs, and give the planner accurate sizes for choosing broadcast joins.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimlake.sources.folders import Folder, OwnedFolder


def _shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = (
            OwnedFolder(Folder(spark, tempfile.gettempdir()), "claimlake")
            .keep_until_exit()
            .path
        )
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create a shared scratch folder that is kept until the application exits."""
    return OwnedFolder(_shared_folder(spark), label).keep_until_exit()


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder and return its path."""
    return create_scratch_folder(spark, label).path


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they can be reused without recomputation."""
    spark = rows.sparkSession
    return _write_and_read(spark, rows, create_scratch_path(spark, "rows"))


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the `with` block, reading them back through `spark`."""
    with OwnedFolder(_shared_folder(spark), "rows") as folder:
        yield _write_and_read(spark, rows, folder.path)
