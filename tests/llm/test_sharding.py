import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tallyloom.llm import queries
from tallyloom.llm.sharding import ShardLeaf, ShardTree, assign_shards, write_shards
from tallyloom.llm.tables import read_table
from tests.llm.corpus import create_documents_df, read_rows
from tests.support import assert_same_rows

KEYS = np.random.default_rng(1).integers(0, 2**64, 60_000, np.uint64)


def test_rows_get_unique_slots_and_rebalance_only_to_new_shard(spark, corpus_dir):
    placement_df = queries.shard_placement(spark, corpus_dir)
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_rows(corpus_dir, "documents")
    ]
    expected = [
        {"doc_id": doc_id, "size": len(text) + 8, "text_crc32": zlib.crc32(text)}
        for doc_id, text in texts
    ]
    assert_same_rows(placement_df.select("doc_id", "size", "text_crc32"), expected)

    slots_by_shard = defaultdict(list)
    shard_by_doc_id = {}
    for row in placement_df.collect():
        assert (
            row.law == "key"
            and 0 <= row.shard < 24
            and row.grown_shard in (row.shard, 24)
        )
        assert shard_by_doc_id.setdefault(row.doc_id, row.shard) == row.shard
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_shard_preserves_balance_and_moves_keys_only_to_new_shard():
    before = ShardTree.regular(1).locate(KEYS)
    for num_shards in range(2, 28):
        after = ShardTree.regular(num_shards).locate(KEYS)
        assert set(after[after != before]) == {num_shards - 1}
        assert np.bincount(after) / len(KEYS) == pytest.approx(
            np.full(num_shards, 1 / num_shards), rel=0.1
        )
        before = after


def test_key_distribution_is_proportional_to_shard_weights():
    weights = [1, 2, 3, 0.5, 4]
    leaves = [
        ShardLeaf("ab"[n // 3], str(n % 2), str(n), n, weight)
        for n, weight in enumerate(weights)
    ]
    key_fractions = np.bincount(ShardTree(leaves).locate(KEYS)) / len(KEYS)
    assert key_fractions == pytest.approx(np.array(weights) / sum(weights), rel=0.06)


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it():
    leaves = ShardTree.regular(36).places
    reweighted_leaf = leaves[5]
    before = ShardTree(leaves).locate(KEYS)
    after = ShardTree(
        [
            replace(leaf, weight=3) if leaf is reweighted_leaf else leaf
            for leaf in leaves
        ]
    ).locate(KEYS)
    path_by_shard = {leaf.shard: leaf.path for leaf in leaves}
    moves = set(zip(before[before != after], after[before != after]))
    assert moves
    for source, target in moves:
        level = next(
            n for n in range(3) if path_by_shard[source][n] != path_by_shard[target][n]
        )
        assert path_by_shard[target][: level + 1] == reweighted_leaf.path[: level + 1]


def test_assignment_is_independent_of_partitioning_and_preserves_other_columns(
    spark, awkward_corpus
):
    documents_df = read_table(spark, awkward_corpus, "documents")
    tree = ShardTree.regular(3)
    placement_df = assign_shards(documents_df, tree)
    assert_same_rows(placement_df, assign_shards(documents_df.repartition(5), tree))
    assert_same_rows(
        placement_df.drop("shard", "slot"), documents_df.drop("shard", "slot")
    )


def test_written_shards_match_assignment(spark, tmp_path):
    documents_df = create_documents_df(spark, [(n, f"text {n}") for n in range(100)])
    tree = ShardTree.regular(5)
    write_shards(documents_df, tree, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")),
        assign_shards(documents_df, tree).drop("slot"),
    )


@pytest.mark.parametrize(
    "places",
    [
        [],
        [ShardLeaf("a", "a", "a", None)],
        [ShardLeaf("a", "a", "a", 0, 0)],
        [ShardLeaf("a", "a", "a", 0)] * 2,
    ],
)
def test_rejects_invalid_shard_trees(places):
    with pytest.raises(ValueError):
        ShardTree(places)
