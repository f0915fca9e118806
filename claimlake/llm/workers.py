"""Arrow UDF helpers that run Python on the executors in chunks of about 1-2 MB of text."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimlake.llm.frames import unused_column_name

_SLICE_BYTES = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH and limit the Arrow batch size.

    A batch size already configured on the session is preserved. Remote executors need the package
    installed or shipped with `--py-files`.
    """
    import_root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(4 * _SLICE_BYTES))


def _slice_batch(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split a batch into row ranges, balanced by the bytes in its first column if that is a string."""
    boundaries = [0, len(columns[0])]
    if columns[0].type in (pa.string(), pa.large_string()):
        cum_bytes = np.cumsum(pc.binary_length(columns[0]).fill_null(0).to_numpy())
        byte_offsets = np.linspace(
            0, cum_bytes[-1], cum_bytes[-1] // _SLICE_BYTES + 1, endpoint=False
        )
        boundaries += np.searchsorted(cum_bytes, byte_offsets).tolist()
    for start, end in pairwise(sorted(set(boundaries))):
        yield [column[start:end] for column in columns]


def with_arrow_columns(
    df: DataFrame, batch_func: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_func` to `inputs` in an Arrow UDF.

    `batch_func` takes one Arrow array per input and returns one sequence per output column. Only
    the inputs are serialized to Python. The result is wrapped in `explode`, which stops the
    optimizer from evaluating the UDF a second time for a filter.
    """
    prepare_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def to_struct_array(values: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(values, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(result_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(batch_func(*chunk)) for chunk in _slice_batch(columns)]
        )

    result_col = unused_column_name(df)
    result_df = df.withColumn(result_col, F.explode(F.array(process_batch(*inputs))))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def vectorize_row_function(
    row_func: Callable[..., Sequence],
) -> Callable[..., Sequence]:
    """Wrap a row-wise Python function as a batch function for `with_arrow_columns`."""
    return lambda *columns: list(
        zip(*map(row_func, *(column.to_pylist() for column in columns)))
    )
