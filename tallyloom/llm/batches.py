"""Helpers for processing Arrow batches inside tasks, with memory usage independent of partition size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

# Target size of a slice of texts. Texts are never split, so a slice may exceed this by up to one text.
SLICE_BYTES = 2 * 1024 * 1024

_ROWS_PER_BATCH = 10_000


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of text. The ``text`` column must be non-null."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"]):
            yield batch[start:end]


def make_text_udf(
    compute: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``compute`` to slices of its input. The first column must be non-null text."""

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for start, end in _slice_bounds(columns[0]):
                yield compute(*(column[start:end] for column in columns))

    return arrow_udf(process_slices, return_type)


def map_groups(
    rows: DataFrame,
    key_count: int,
    compute: Callable[[list[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Group by the first ``key_count`` columns and apply ``compute`` to each group. Group size must be bounded.

    Groups share Arrow batches, which is much cheaper than one batch per group when there are many small groups. Rows
    are sorted within each group, so the result is deterministic if a task is retried after executor loss.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            row
            for _, group in groupby(records, lambda row: row[:key_count])
            for row in compute(list(group))
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)

    sorted_df = rows.repartition(*rows.columns[:key_count]).sortWithinPartitions(
        *rows.columns
    )
    return sorted_df.mapInArrow(process_groups, from_arrow_schema(schema))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array whose element ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array whose element ``n`` is the bytes of ``values[offsets[n]:offsets[n + 1]]``."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return offsets, as in ``lengths_to_offsets``, for runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def _slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return pairwise(find_run_offsets(starts // SLICE_BYTES).tolist())
