"""Helpers for collecting results from Spark and the SQL definitions as plain Python values."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import takewhile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from claimlake.definitions import SqlDefinitions
from tests.samples import TABLES

DEFINITIONS = SqlDefinitions()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, tuple | list):
        return False, [_sort_key(item) for item in value if not isinstance(item, float)]
    return value is None, value


def sort_rows(records) -> list[tuple]:
    """Sort rows with nulls last, ignoring floats so that rounding differences cannot change the order."""
    return sorted(records, key=_sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to naive UTC datetimes."""
    return sort_rows(
        tuple(map(_normalize_value, row))
        for row in df.selectExpr(*columns or ["*"]).collect()
    )


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = rows(df, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def run_sql(query: str, data_dir: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(query)
        return result.columns, sort_rows(result.fetchall())


def expected_rows(name: str, data_dir: str, columns: str = "*") -> list[tuple]:
    """Run the named SQL definition and return its rows."""
    return run_sql(f"SELECT {columns} FROM ({DEFINITIONS.query(name)})", data_dir)[1]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str, tables=TABLES) -> None:
    columns, expected = run_sql(query, data_dir, tables)
    assert df.columns == columns
    assert rows(df) == [
        tuple(pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in row)
        for row in expected
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def _sum_stage_metric(spark: SparkSession, job: Callable[[], None], metric: str) -> int:
    context = spark.sparkContext._jsc.sc()
    store = context.statusStore()

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        stages = store.stageList(
            None, False, False, getattr(store, "stageList$default$4")(), None
        )
        return (stages.apply(i) for i in range(stages.size()))

    last_stage_id = next(iter_stages_newest_first()).stageId()
    job()
    return sum(
        getattr(stage, metric)()
        for stage in takewhile(
            lambda s: s.stageId() > last_stage_id, iter_stages_newest_first()
        )
    )


def rows_read(spark: SparkSession, job: Callable[[], None]) -> int:
    """Run the job and return the number of rows its stages read from files."""
    return _sum_stage_metric(spark, job, "inputRecords")


def rows_written(spark: SparkSession, job: Callable[[], None]) -> int:
    """Run the job and return the number of rows its stages write to files."""
    return _sum_stage_metric(spark, job, "outputRecords")


def rows_shuffled(spark: SparkSession, job: Callable[[], None]) -> int:
    """Run the job and return the number of shuffle records its stages write."""
    return _sum_stage_metric(spark, job, "shuffleWriteRecords")


def bytes_shuffled(spark: SparkSession, job: Callable[[], None]) -> int:
    """Run the job and return the number of shuffle bytes its stages write."""
    return _sum_stage_metric(spark, job, "shuffleWriteBytes")
