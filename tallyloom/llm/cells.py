"""A packed shuffle for records of a few bytes each, with roughly one record per word in the corpus.

A Spark row is several times larger than such a record, so each task hash-partitions its records into cells (buckets)
and emits one row per cell with the columns packed as binary. With a very large number of cells each row would hold only
a record or two, so the shuffle then runs in two stages, each with a fan-out of the square root of the cell count.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyloom.llm.batches import to_binary_array, find_run_offsets
from tallyloom.session import get_shuffle_partitions

RECORDS_PER_CELL = 1_000_000
MAX_FAN_OUT = 4096

# A pair of unsigned 64-bit hashes, which assign records to cells, and the record columns.
Records = tuple[np.ndarray, Sequence[np.ndarray]]


@dataclass(frozen=True)
class Cells:
    """Packed records with the columns in ``layout``, hash-partitioned into ``count`` cells.

    Records with the same hash go to the same cell, so producers must limit hot keys to avoid skew. Producers must
    also be deterministic: a retried task must send the same records to the same cells.
    """

    packed: DataFrame
    layout: Mapping[str, type]
    count: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        emit_records: Callable[[Iterator[pa.RecordBatch]], Iterable[Records]],
        layout: Mapping[str, type],
        record_count: int,
    ) -> "Cells":
        """Partition emitted records into cells of bounded size, using ``record_count`` as an upper estimate."""
        n_partitions = get_shuffle_partitions(rows.sparkSession)

        def map_stage(pack: Callable, schema: str) -> DataFrame:
            return rows.mapInArrow(lambda batches: pack(emit_records(batches)), schema)

        return _shuffle_to_cells(
            map_stage,
            layout,
            n_partitions
            * max(math.ceil(record_count / RECORDS_PER_CELL / n_partitions), 1),
        )

    def regroup(
        self, func: Callable[..., Iterable[Records]], layout: Mapping[str, type]
    ) -> "Cells":
        """Apply ``func`` to each cell's columns and repartition the resulting records."""

        def map_stage(pack: Callable, schema: str) -> DataFrame:
            return self.reduce(
                lambda *columns: pa.Table.from_batches(pack(func(*columns))), schema
            )

        return _shuffle_to_cells(map_stage, layout, self.count)

    def reduce(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each cell's columns and return the results as a DataFrame."""
        layout = self.layout

        def reduce_cell(cell: pa.Table) -> pa.Table:
            return func(
                *(
                    np.frombuffer(b"".join(cell[name].to_pylist()), dtype)
                    for name, dtype in layout.items()
                )
            )

        n_partitions = get_shuffle_partitions(self.packed.sparkSession)
        return (
            self.packed.repartitionById(n_partitions, "cell")
            .groupBy("cell")
            .applyInArrow(reduce_cell, schema)
        )


def _shuffle_to_cells(
    map_stage: Callable[[Callable, str], DataFrame],
    layout: Mapping[str, type],
    count: int,
) -> Cells:
    """Build cells from the output of ``map_stage``, which takes a packing function and the packed row schema."""
    if count <= MAX_FAN_OUT:
        return Cells(
            map_stage(
                partial(_pack_records, layout=layout, count=count),
                _build_packed_schema(layout),
            ),
            layout,
            count,
        )
    fan_out = math.isqrt(count)
    relay_layout = {"destination": np.uint32, **layout}

    def route_to_relays(records: Iterable[Records]) -> Iterator[pa.RecordBatch]:
        relay_offset = TaskContext.get().partitionId() % fan_out
        for hashes, columns in records:
            cell_ids = hashes % count
            yield from _pack_records(
                [(cell_ids - cell_ids % fan_out + relay_offset, (cell_ids, *columns))],
                relay_layout,
                count,
            )

    def route_to_destination(destination: np.ndarray, *columns: np.ndarray) -> pa.Table:
        return pa.Table.from_batches(
            _pack_records([(destination, columns)], layout, count)
        )

    relay_cells = Cells(
        map_stage(route_to_relays, _build_packed_schema(relay_layout)),
        relay_layout,
        count,
    )
    return Cells(
        relay_cells.reduce(route_to_destination, _build_packed_schema(layout)),
        layout,
        count,
    )


def _build_packed_schema(layout: Mapping[str, type]) -> str:
    return ", ".join(["cell int", *(f"{name} binary" for name in layout)])


def _pack_records(
    records: Iterable[Records], layout: Mapping[str, type], count: int
) -> Iterator[pa.RecordBatch]:
    for hashes, columns in records:
        cell_ids = (hashes % count).astype(np.min_scalar_type(count))
        sort_order = np.argsort(cell_ids, kind="stable")
        offsets = find_run_offsets(cell_ids[sort_order])
        typed_columns = (
            values.astype(dtype, copy=False)
            for values, dtype in zip(columns, layout.values(), strict=True)
        )
        packed_columns = [
            to_binary_array(offsets, values[sort_order]) for values in typed_columns
        ]
        yield pa.record_batch(
            [cell_ids[sort_order[offsets[:-1]]].astype(np.int32), *packed_columns],
            ["cell", *layout],
        )
