"""Apply a NumPy function to each series in a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.operators.series import SeriesSpec

_SERIES_START_COLUMN = "_opens_series"


def map_series(
    df: DataFrame,
    spec: SeriesSpec,
    func: Callable[..., Mapping[str, Any]],
    arg_exprs: Mapping[str, str],
    result_ddl: str,
    *,
    keep: Sequence[str] = (),
    last_row_only: bool = False,
) -> DataFrame:
    """Call ``func`` once per series, and return its results with the key, date and ``keep`` columns.

    ``arg_exprs`` maps the function's parameters to SQL expressions. Each is passed as an array in date
    order, or as a matrix for array-typed expressions. The function returns the columns of the ``result_ddl``
    schema, each with one value per row or one for the whole series. NaN, None and omitted columns become null.
    A numerical error in one series does not fail the job: that series' results are null, and its
    ``status`` column, if present, is ``failed``.

    Uses ``mapInArrow`` over sorted partitions. A grouped map would be equivalent, but it opens an Arrow
    stream for every group, which takes several times as long as fitting a short series.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_fields = list(to_arrow_schema(result_schema))
    passthrough_schema = df.select(*spec.keys, "cal_date", *keep).schema
    passthrough_cols = passthrough_schema.fieldNames()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_series(batches):
            arg_arrays = {
                name: _to_numpy(batch[f"_argument_{name}"]) for name in arg_exprs
            }
            results = [
                _call_or_mark_failed(
                    func,
                    {name: values[start:end] for name, values in arg_arrays.items()},
                )
                for start, end in pairwise(offsets)
            ]
            output = batch.select(passthrough_cols)
            if last_row_only:
                output = output.take(offsets[1:] - 1)
            for field in result_fields:
                values = _to_arrow(field, results, np.diff(offsets), last_row_only)
                output = output.append_column(field, values)
            yield output

    # The window also guarantees that all rows of a series are in the same partition.
    flagged_df = df.selectExpr(
        *passthrough_cols,
        *(
            f"{expression} AS _argument_{name}"
            for name, expression in arg_exprs.items()
        ),
        f"row_number() {spec.over()} = 1 AS {_SERIES_START_COLUMN}",
    )
    sorted_df = flagged_df.sortWithinPartitions(*spec.keys, "cal_date")
    return sorted_df.mapInArrow(
        process_partition, StructType([*passthrough_schema, *result_schema])
    )


def _call_or_mark_failed(
    func: Callable[..., Mapping[str, Any]], kwargs: Mapping[str, np.ndarray]
) -> Mapping[str, Any]:
    try:
        return func(**kwargs)
    except (ArithmeticError, np.linalg.LinAlgError):
        return {"status": "failed"}


def _rebatch_by_series(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign batches to series boundaries, yielding each with its series' start offsets and the final end offset."""
    remainder = None
    for batch in filter(len, batches):
        if remainder is not None:
            batch = pa.concat_batches([remainder, batch])
        starts = np.flatnonzero(_to_numpy(batch[_SERIES_START_COLUMN]))
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
        remainder = batch.slice(starts[-1])
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return _to_numpy(column.flatten()).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def _to_arrow(
    field: pa.Field, results: list[Mapping], lengths: np.ndarray, last_row_only: bool
) -> pa.Array:
    is_vector = pa.types.is_list(field.type)
    chunks = []
    for result, length in zip(results, lengths):
        value = np.asarray(result.get(field.name, np.empty(0) if is_vector else None))
        row_values = np.broadcast_to(
            value, (length, value.shape[-1]) if is_vector else length
        )
        chunks.append(row_values[-1:] if last_row_only else row_values)
    values = np.concatenate([chunk.ravel() for chunk in chunks])
    if not is_vector:
        return pa.array(values, field.type, from_pandas=True)
    list_lengths = np.concatenate([np.full(*chunk.shape) for chunk in chunks])
    offsets = np.append(0, list_lengths.cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values, mask=pa.array(list_lengths == 0)
    ).cast(field.type)
