"""Shard assignment using a weighted hash tree of regions, racks and shards.

At each level of the tree, every child draws an exponential arrival time from a hash of the row key and its own name,
divided by its weight, and the earliest is selected (the straw buckets of Weil et al., "CRUSH", 2006). Each draw
depends only on its own subtree, so rows only move into or out of subtrees whose weights change.

A rack may reserve leaves for future shards. If a row maps to a reserved leaf, its region retries with a later arrival
time. Filling a reserved leaf or adding a region therefore only moves rows into the new shards.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, groupby, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from tallyloom.llm.expressions import unique_column_name
from tallyloom.llm.words import mix64
from tallyloom.operators.ordering import assign_sequential_ids
from tallyloom.storage import Workspace

_RESERVED_SHARD = -1


@dataclass(frozen=True)
class ShardLeaf:
    """A shard tree leaf, reserved if ``shard`` is None. Its path seeds the hashes and must not change."""

    region: str
    rack: str
    name: str
    shard: int | None
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, str]:
        return self.region, self.rack, self.name


class ShardTree:
    """Distributes keys across shards in proportion to their leaf weights."""

    def __init__(self, leaves: Sequence[ShardLeaf]):
        shards = [leaf.shard for leaf in leaves if leaf.shard is not None]
        if not shards or min(shards) < 0:
            raise ValueError(
                "A tree needs at least one shard, and shards are numbered from 0."
            )
        if len({leaf.path for leaf in leaves}) < len(leaves) or any(
            leaf.weight <= 0 for leaf in leaves
        ):
            raise ValueError("Places need distinct names and positive weights.")
        self.places = sorted(leaves, key=lambda leaf: leaf.path)

    @classmethod
    def regular(
        cls, num_shards: int, racks_per_region: int = 3, shards_per_rack: int = 4
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, region by region. Adding a shard only moves rows into it."""
        num_regions = math.ceil(num_shards / (racks_per_region * shards_per_rack))
        paths = product(
            range(num_regions), range(racks_per_region), range(shards_per_rack)
        )
        return cls(
            [
                ShardLeaf(*map(str, path), shard if shard < num_shards else None)
                for shard, path in enumerate(paths)
            ]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard for a key, hashed as a string. Null is treated as a regular key."""

        @arrow_udf("int")
        def locate_shards(key_hashes: pa.Array) -> pa.Array:
            return pa.array(self.locate(key_hashes.to_numpy().view(np.uint64)))

        return locate_shards(xxhash64(key.cast("string")))

    def locate(self, key_hashes: np.ndarray) -> np.ndarray:
        """Return the shard for each unsigned 64-bit hash."""
        earliest_times = np.full(len(key_hashes), np.inf)
        shards = np.full(len(key_hashes), _RESERVED_SHARD, np.int32)
        for region in _group_by_subtree(self.places, 1):
            if all(leaf.shard is None for leaf in region):
                continue
            pending = np.arange(len(key_hashes))
            arrival_times = np.zeros(len(key_hashes))
            for attempt in count():
                arrival_times[pending] += _draw_exponential(
                    key_hashes[pending], region, 1, attempt
                )
                pending = pending[arrival_times[pending] < earliest_times[pending]]
                if not len(pending):
                    break
                selected = _select_shards(key_hashes[pending], region, 2, attempt)
                assigned = selected != _RESERVED_SHARD
                shards[pending[assigned]], earliest_times[pending[assigned]] = (
                    selected[assigned],
                    arrival_times[pending[assigned]],
                )
                pending = pending[~assigned]
        return shards


def assign_shards(df: DataFrame, tree: ShardTree, key_col: str = "doc_id") -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Slots are contiguous and zero-based within each shard.

    Slots are ordered by key (nulls first), with ties broken by a hash of the row contents. Duplicate rows get
    consecutive slots, and empty input gives empty output. There are no requirements on the other columns. Slots are
    numbered by range partition, so neither a whole shard nor a hot key has to go through a single task.
    """
    keyed_df = df.select(
        tree.shard_of(col(key_col)).alias("shard"),
        col(key_col).alias("key"),
        xxhash64(to_json(struct("*"))).alias("contents"),
        monotonically_increasing_id().alias("copy"),
        struct("*").alias("row"),
    )
    workspace = Workspace(df.sparkSession, "shards")
    with Workspace(df.sparkSession, "shard_keys") as scratch:
        sort_cols = ["shard", "key", "contents", "copy"]
        numbered_df = assign_sequential_ids(
            scratch.materialize(keyed_df, "keyed"), sort_cols, workspace, "numbered"
        ).rows
    shard_offsets = workspace.materialize(
        numbered_df.groupBy("shard").agg(F.min("id").alias("first_id")), "firsts"
    )

    assignment_col = unique_column_name(df, "place")
    assigned_df = numbered_df.join(broadcast(shard_offsets), "shard").select(
        "row.*",
        struct("shard", (col("id") - col("first_id")).alias("slot")).alias(
            assignment_col
        ),
    )
    return assigned_df.withColumns(
        {name: col(assignment_col)[name] for name in ("shard", "slot")}
    ).drop(assignment_col)


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key_col: str = "doc_id"
) -> None:
    """Write Parquet partitioned by ``shard`` to a new ``path``. Multiple tasks can write to the same shard."""
    sharded_df = df.withColumn("shard", tree.shard_of(col(key_col)))
    sharded_df.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")


def _group_by_subtree(leaves: Sequence[ShardLeaf], depth: int) -> list[list[ShardLeaf]]:
    return [
        list(group) for _, group in groupby(leaves, key=lambda leaf: leaf.path[:depth])
    ]


def _draw_exponential(
    key_hashes: np.ndarray, subtree: Sequence[ShardLeaf], depth: int, attempt: int
) -> np.ndarray:
    """Draw an exponential arrival time for each key, using the subtree's total weight as the rate."""
    seed = xxhash.xxh64_intdigest("\0".join(subtree[0].path[:depth]).encode(), attempt)
    uniform = ((mix64(key_hashes ^ seed) >> 12) + 0.5) / 2**52
    return -np.log(uniform) / sum(leaf.weight for leaf in subtree)


def _select_shards(
    key_hashes: np.ndarray, subtree: Sequence[ShardLeaf], depth: int, attempt: int
) -> np.ndarray:
    """Select a shard for each key by recursively taking the child with the earliest arrival, starting at ``depth``."""
    if len(subtree) == 1:
        return np.full(
            len(key_hashes),
            _RESERVED_SHARD if subtree[0].shard is None else subtree[0].shard,
        )
    children = _group_by_subtree(subtree, depth)
    selected_children = np.argmin(
        [_draw_exponential(key_hashes, child, depth, attempt) for child in children],
        axis=0,
    )
    shards = np.empty(len(key_hashes), np.int32)
    for child_idx in np.unique(selected_children):
        mask = selected_children == child_idx
        shards[mask] = _select_shards(
            key_hashes[mask], children[child_idx], depth + 1, attempt
        )
    return shards
