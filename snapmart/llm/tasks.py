"""Helpers for running numpy code in Spark tasks on Arrow batches of bounded size.

Functions passed to these helpers return a mapping of column names to values: numpy or Arrow arrays,
`Ragged` for list and binary columns, and nested mappings for structs.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import starmap
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapmart.llm.ragged import Ragged

Columns = Mapping[str, Any]

# Process text in chunks of this size so that temporary arrays fit in the CPU cache.
BATCH_BYTES = 2**18
# Larger chunks are more efficient when each distinct word is processed only once per chunk.
VOCABULARY_BATCH_BYTES = 2**24


def text_bytes(text_col: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text_col, lit("")).cast("binary")


def _to_arrow(column: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(column, Mapping):
        fields = [_to_arrow(column[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(fields, fields=list(arrow_type))
    if isinstance(column, Ragged) and pa.types.is_list(arrow_type):
        values = _to_arrow(column.values, arrow_type.value_type)
        return pa.ListArray.from_arrays(
            pa.array(column.offsets, pa.int32()), values, arrow_type
        )
    if isinstance(column, Ragged):
        column = column.to_binary()
    elif isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    elif isinstance(column, np.ndarray) and column.dtype == np.uint64:
        column = column.view(np.int64)
    return (
        column.cast(arrow_type)
        if isinstance(column, pa.Array)
        else pa.array(column, arrow_type)
    )


def _make_batch_converter(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return lambda columns: pa.RecordBatch.from_struct_array(
        _to_arrow(columns, arrow_type)
    )


def _add_library_to_worker_path() -> None:
    """Add the library's driver-side path to the workers' PYTHONPATH, in case it is not installed."""
    environment = SparkSession.active().sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def apply_text_udf(
    text_col: Column | str,
    func: Callable[[Ragged], Columns],
    schema: str,
    chunk_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to chunks of a text column as an Arrow UDF, returning one struct per row."""
    _add_library_to_worker_path()
    to_batch = _make_batch_converter(schema)

    @arrow_udf(schema)
    def from_text(texts: pa.Array) -> pa.Array:
        chunks = Ragged.from_arrow(texts).portions(chunk_bytes)
        return pa.concat_arrays(
            [to_batch(func(chunk)).to_struct_array() for _, chunk in chunks]
        )

    return from_text(text_bytes(text_col))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return the rows it yields."""
    _add_library_to_worker_path()
    to_batch = _make_batch_converter(schema)
    return df.mapInArrow(lambda batches: map(to_batch, func(batches)), schema)


def iter_text_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[Ragged, pa.RecordBatch]]:
    """Yield chunks of the `text` column with their source rows. The column must have no nulls."""
    for batch in batches:
        for row_slice, texts in Ragged.from_arrow(batch["text"]).portions(chunk_bytes):
            yield texts, batch[row_slice]
        # Arrow's memory pool would otherwise retain this memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[Ragged, pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each `text` chunk and its source rows. It may return any number of rows."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return starmap(func, iter_text_batches(batches, chunk_bytes))

    return map_batches(df.withColumn("text", text_bytes()), process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must bound the group size."""
    _add_library_to_worker_path()
    to_batch = _make_batch_converter(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([to_batch(func(group))]), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames by `keys` and apply `func` to each group pair."""
    _add_library_to_worker_path()
    to_batch = _make_batch_converter(schema)
    # Re-alias the columns to avoid ambiguous references when `right_df` is derived from `left_df`.
    cogrouped = left_df.groupBy(*keys).cogroup(
        right_df.toDF(*right_df.columns).groupBy(*keys)
    )
    return cogrouped.applyInArrow(
        lambda left, right: pa.Table.from_batches([to_batch(func(left, right))]), schema
    )
