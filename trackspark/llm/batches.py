"""Convert between Spark's Arrow batches and flat NumPy arrays, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, object]

SLICE_SIZE = 4 << 20


def map_batches(
    df: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``step`` that yields mappings of column names to arrays or lists."""
    spark_schema, pa_schema = _parse_schemas(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(out, schema=pa_schema) for out in step(batches)
        ),
        spark_schema,
    )


def map_slices(
    df: DataFrame,
    step: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_col: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``step`` to batch slices that each hold about ``size`` bytes or elements of column ``size_col``."""
    return map_batches(
        df,
        lambda batches: map(step, iter_bounded_slices(batches, size_col, size)),
        schema,
    )


def repartition_and_group(df: DataFrame, n_partitions: int, *keys: str) -> GroupedData:
    """Group by ``keys`` over at least ``n_partitions``, so parallelism follows data size, not the shuffle setting."""
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    ).groupBy(*keys)


def map_groups(
    groups: GroupedData, step: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a ``step`` that returns columns by name. The caller must bound the group size."""
    spark_schema, pa_schema = _parse_schemas(schema)
    return groups.applyInArrow(
        lambda group: pa.table(step(group), schema=pa_schema), spark_schema
    )


def map_group_pairs(
    left: GroupedData,
    right: GroupedData,
    step: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two tables cogrouped by key."""
    spark_schema, pa_schema = _parse_schemas(schema)
    return left.cogroup(right).applyInArrow(
        lambda a, b: pa.table(step(a, b), schema=pa_schema), spark_schema
    )


def _parse_schemas(schema: str) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def iter_bounded_slices(
    batches: Iterable[pa.RecordBatch], size_col: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices in which ``size_col`` exceeds ``size`` by at most one value."""
    for batch in filter(len, batches):
        values = batch[size_col]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
        for start, stop in pairwise([*run_starts(end_offsets // size), len(batch)]):
            yield batch.slice(start, stop - start)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the ``n + 1`` offsets that delimit its values."""
    values = _combine_chunks(values).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`flatten_bytes`, but for numeric lists."""
    lists = _combine_chunks(lists)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def unpack_numbers(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat ``dtype`` array and element offsets. Inverse of :func:`binary_array`."""
    data, offsets = flatten_bytes(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which are in elements rather than bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def binary_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Build a binary array from arbitrary, possibly overlapping slices of ``data``."""
    return binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def list_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return list_array(
        values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
