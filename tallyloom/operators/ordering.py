"""Order-dependent operations: deduplication, sequential id assignment and ranking."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from tallyloom.operators.lookup import (
    join_on_keys,
    keys_fit_broadcast,
    prefilter_by_keys,
)
from tallyloom.storage import Workspace

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the upper bits.
_INDEX_BITS = 33
_KEY_HASH = "_key_hash"


class NumberedRows(NamedTuple):
    rows: DataFrame
    row_count: int


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` value.

    Returns the keys, ``order_by``, ``columns`` and any ``aggregates``. Uses an aggregation instead of
    a window, so each task shuffles only one row per key, even for hot keys.
    """
    return _first_per_hashed_key(rows, keys, order_by, columns, aggregates).drop(
        _KEY_HASH
    )


def first_per_new_key(
    rows: DataFrame,
    existing_keys: DataFrame,
    order_by: str,
    columns: Sequence[str],
    *,
    null_matches: bool,
) -> DataFrame:
    """Apply ``first_per_key`` to rows with no match in ``existing_keys``, whose columns define the key."""
    keys = existing_keys.columns
    if keys_fit_broadcast(existing_keys, keys):
        new_rows = join_on_keys(
            rows, existing_keys, keys, "left_anti", null_matches=null_matches
        )
        return first_per_key(new_rows, keys, order_by, columns)
    # Deduplicate both sides first so that hot keys cannot skew the join.
    candidates = _first_per_hashed_key(rows, keys, order_by, columns, {})
    prefiltered = prefilter_by_keys(
        existing_keys, rows.select(*keys), null_matches=null_matches
    )
    distinct = (
        prefiltered.select(xxhash64(*keys).alias(_KEY_HASH), *keys)
        .distinct()
        .hint("merge")
    )
    return join_on_keys(
        candidates, distinct, distinct.columns, "left_anti", null_matches=null_matches
    ).drop(_KEY_HASH)


def assign_sequential_ids(
    rows: DataFrame,
    order_by: Sequence[str],
    workspace: Workspace,
    name: str,
    *,
    after: int = 0,
) -> NumberedRows:
    """Add a consecutive ``id`` starting at ``after + 1``, ordered by ``order_by``, which must be unique.

    A global ``row_number`` would run in a single task. Instead, each task numbers one range partition
    and only the partition sizes are collected. The partitions are materialized in the workspace first
    to keep ids stable across retries.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = workspace.materialize(
        partitioned.withColumn("_slot", monotonically_increasing_id()), name
    )

    partition_id = f"int(shiftright(_slot, {_INDEX_BITS}))"
    row_counts = dict(indexed.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    offset_sql = f"array({', '.join(f'{value}L' for value in offsets)})[{partition_id}]"
    numbered = indexed.withColumn(
        "id", expr(f"{offset_sql} + _slot % {2**_INDEX_BITS}")
    ).drop("_slot")
    return NumberedRows(numbered, sum(row_counts.values()))


def with_rank(
    summary: DataFrame, *order_by: Column | str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``rank_no``. Use only on summaries: each window partition runs in one task."""
    return summary.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )


def get_top_n(rows: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``limit`` rows with ``rank_no``. Safe on large inputs: each task keeps only its local top N."""
    return with_rank(rows.orderBy(*order_by).limit(limit), *order_by)


def _first_per_hashed_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    # This runs as a sort-based aggregation. Leading with a hash lets the sort compare a single number,
    # whereas order ids would tie on their common prefix.
    grouped = rows.groupBy(xxhash64(*keys).alias(_KEY_HASH), *keys)
    first_row = F.min(struct(order_by, *columns)).alias("_first")
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return grouped.agg(first_row, *extra_aggs).select(
        _KEY_HASH, *keys, "_first.*", *aggregates
    )
