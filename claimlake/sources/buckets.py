"""Keyed tables with bucketed, sorted base files, so reads and upserts avoid shuffling the base."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import gcd
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimlake.sources.folders import Folder
from claimlake.sources.tables import FILE_OPTIONS, Columns, KeyedTable, to_ddl

# Bucket count for new tables; defaults to one per core. Each bucket is read by a single task.
BUCKETS_SETTING = "spark.claimlake.buckets"

_BUCKET_COUNT_PREFIX = "_buckets="
_FILES_PER_PARTITION = 16


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark supports bucketing only through the catalog. Dropping an external table keeps its files.
    """
    name = f"default.claimlake_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class BucketedTable(KeyedTable):
    """A keyed table with a non-null key and a bucket count fixed at creation."""

    _SAME_KEY = "="

    def _buckets(self) -> int:
        for name in self.folder.names():
            if name.startswith(_BUCKET_COUNT_PREFIX):
                return int(name.removeprefix(_BUCKET_COUNT_PREFIX))
        num_buckets = int(
            self.spark.conf.get(BUCKETS_SETTING, None)
            or self.spark.sparkContext.defaultParallelism
        )
        (self.folder / f"{_BUCKET_COUNT_PREFIX}{num_buckets}").create()
        return num_buckets

    def layout_sql(self) -> str:
        """Return the DDL clause that declares how the base files are bucketed and sorted."""
        key_columns = ", ".join(self.key)
        return f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self._buckets()} BUCKETS"

    def _dealt(self, df: DataFrame, grouped: bool = False) -> DataFrame:
        """Repartition by key, unless the rows are already grouped and would not produce too many files.

        Shuffles and buckets use the same hash, so each partition writes to `num_buckets / gcd` buckets.
        """
        num_buckets = self._buckets()
        conf = df.sparkSession.conf
        initial_partitions = conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        num_partitions = int(
            initial_partitions or conf.get("spark.sql.shuffle.partitions")
        )
        if (
            grouped
            and num_buckets // gcd(num_buckets, num_partitions) <= _FILES_PER_PARTITION
        ):
            return df
        return df.repartition(num_buckets, *self.key)

    def _write_base(self, df: DataFrame, base_dir: Folder, folder_by: Columns) -> None:
        writer = (
            df.write.options(**FILE_OPTIONS)
            .bucketBy(self._buckets(), *self.key)
            .sortBy(*self.key)
        )
        with _temp_table_name(df.sparkSession) as name:
            writer.saveAsTable(name, "parquet", path=base_dir.qualified().path)
        self._refuse_nulls(base_dir)

    def _read_base(self, base_dir: Folder) -> DataFrame:
        storage_clause = (
            f"USING parquet {self.layout_sql()} LOCATION {base_dir.as_sql()}"
        )
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(self.columns)}) {storage_clause}"
            )
            return self.spark.table(name)
