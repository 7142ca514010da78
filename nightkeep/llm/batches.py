"""Moving between Arrow batches and numpy arrays inside a task, in slices of bounded size.

Lists of unequal length are held as one flat array and *bounds*: list ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightkeep.shipping import ship_package

SLICE_BYTES = 4 << 20

Columns = Mapping[str, Any]


def map_partitions(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``step`` on the slices of each partition, in order. It yields columns by name."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in step(part for batch in batches for part in slice_batch(batch)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # The worker outlives the task, and should not hold its buffers while it waits.
        pa.default_memory_pool().release_unused()

    run.__name__ = step.__name__
    return rows.mapInArrow(run, schema)


def map_slices(
    rows: DataFrame, step: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Run ``step`` on each slice. Columns of ``schema`` that it does not return are passed on."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for part in parts:
            yield {**columns_by_name(part), **step(part)}

    run.__name__ = step.__name__
    return map_partitions(rows, run, schema)


def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive parts, never empty, of at most ``SLICE_BYTES`` or else of one row."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from slice_batch(batch.slice(0, len(batch) // 2))
        yield from slice_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def columns_by_name(batch: pa.RecordBatch) -> Columns:
    """The batch's columns by name."""
    return dict(zip(batch.schema.names, batch.columns))


def from_binary(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column as flat values of ``dtype``, and each row's bounds."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the bytes of ``values`` between the bounds."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """The bounds of consecutive lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_offsets(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Each list as a view of ``values``."""
    return [values[start:end] for start, end in pairwise(bounds.tolist())]
