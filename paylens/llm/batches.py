"""Apply vectorised Python functions to DataFrames in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paylens.llm.arrays import iter_batch_ranges, lengths_to_offsets
from paylens.runtime import prepare_python_workers, unique_name

# NumPy processing needs tens of times the input text size in memory, and is fastest in CPU cache.
SLICE_BYTES = 1 << 20
# Minimum size counted per row, so that slices of empty strings are also bounded.
_MIN_ROW_BYTES = 512

Columns = Sequence[pa.Array | np.ndarray | list]


def add_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    input_columns: Sequence[Column],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns with the same names.

    ``func`` receives one Arrow array per input column, sliced by the byte size of the first, and
    returns one array per new column.
    """
    prepare_python_workers(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _iter_slices(batch.flatten(), slice_bytes):
                yield _build_record_batch(
                    func(*batch_slice), arrow_schema
                ).to_struct_array()
        release_unused_memory()

    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF again.
    compute_udf = arrow_udf(compute_columns, output_schema).asNondeterministic()
    temp_column = unique_name("added")
    struct_df = df.withColumn(temp_column, compute_udf(struct(*input_columns)))
    return struct_df.withColumns(
        {name: col(temp_column)[name] for name in output_schema.names}
    ).drop(temp_column)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[list[pa.Array]]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of column slices, producing batches of ``schema``.

    Slice boundaries are based on the byte size of the first column.
    """
    prepare_python_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in _iter_slices(batch.columns, slice_bytes)
        )
        yield from (
            _build_record_batch(columns, arrow_schema) for columns in func(slices)
        )
        release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but call ``func`` with the columns of one slice at a time."""
    return map_partitions(
        df, lambda slices: (func(*columns) for columns in slices), schema, slice_bytes
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Map each group to rows of ``schema``. The caller must bound group sizes and repartition first."""
    prepare_python_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_build_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed count, so AQE won't coalesce small, compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray, dtype: str = "<u4"
) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets, storing each row as raw bytes."""
    data = np.ascontiguousarray(values, dtype)
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets, treating nulls as empty lists."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def flatten_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow string array into UTF-8 bytes and offsets, treating nulls as empty strings."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def release_unused_memory() -> None:
    """Return unused memory to the OS. Python workers outlive tasks and would retain peak allocations."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _iter_slices(
    arrays: Sequence[pa.Array], max_bytes: int
) -> Iterator[list[pa.Array]]:
    for start, end in iter_batch_ranges(
        lengths_to_offsets(np.maximum(_get_row_sizes(arrays[0]), _MIN_ROW_BYTES)),
        max_bytes,
    ):
        yield [array[start:end] for array in arrays]


def _get_row_sizes(array: pa.Array) -> np.ndarray:
    if pa.types.is_list(array.type):
        return 8 * np.asarray(pc.list_value_length(array).fill_null(0), np.int64)
    if pa.types.is_primitive(array.type):
        return np.zeros(len(array), np.int64)
    return np.asarray(pc.binary_length(array).fill_null(0))


def _build_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
