import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import jaccard, queries, signature_tree
from tallyloom.llm.components import connected_components
from tallyloom.llm.jaccard import find_near_duplicate_groups, find_similar_pairs
from tallyloom.llm.scratch import ScratchSpace
from tallyloom.llm.signature_tree import (
    TreeJoin,
    build_exact_leaves,
    hashed_bitmap,
    build_hashed_leaf,
)
from tallyloom.llm.words import mix64
from tests.llm import plain
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_words,
    read_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def borderline(spark):
    """Return document clusters with similarities above and below the threshold, plus documents sharing boilerplate."""
    rng = random.Random(6)
    texts = [
        apply_random_edits(generate_words(n % 3, 90 + n % 5), n, rng.randint(0, 4))
        for n in range(150)
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(('own', n), rng.randint(1, 25))}"
        for n in range(60)
    ]
    return create_documents_df(spark, zip(rng.sample(range(1000), len(texts)), texts))


def test_groups_match_brute_force(spark, corpus_dir):
    expected = plain.near_duplicates(read_rows(corpus_dir, "documents"))
    assert_same_rows(
        queries.near_duplicates(spark, corpus_dir).drop("copy_of"), expected
    )


def test_groups_match_brute_force_with_small_blocks(borderline, no_broadcasts):
    groups_df = find_near_duplicate_groups(borderline, block_bytes=12_000).drop(
        "copy_of"
    )
    assert_same_rows(groups_df, plain.near_duplicates(collect_rows(borderline)))


@pytest.mark.parametrize(
    "width, percent, block_bytes", [(5, 75, 40_000), (2, 90, 2**21)]
)
def test_all_pairs_match_brute_force(borderline, width, percent, block_bytes):
    deduplicated_rows = collect_rows(
        borderline.groupBy("text").min("doc_id").toDF("text", "doc_id")
    )
    expected = plain.links(deduplicated_rows, width, percent)
    assert len(expected) > 100
    assert sorted(
        map(
            tuple, find_similar_pairs(borderline, width, percent, block_bytes).collect()
        )
    ) == sorted(expected)


def test_prefilter_false_positives_do_not_materialize_extra_sets(spark, monkeypatch):
    set_counts, original_keep = [], ScratchSpace.keep

    def spy_keep(scratch, df, name):
        materialized_df = original_keep(scratch, df, name)
        if name == "sets":
            set_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ScratchSpace, "keep", spy_keep)
    monkeypatch.setattr(jaccard, "screened_by", lambda df, keys: df)
    texts = [generate_text(n % 40, 100) for n in range(80)] + [
        f"{generate_text(0, 100)} more"
    ]
    assert find_similar_pairs(create_documents_df(spark, enumerate(texts))).drop(
        "similarity"
    ).collect() == [(0, 80)]
    assert set_counts == [2]


def test_large_shuffles_run_in_multiple_passes_and_find_all_pairs(
    borderline, monkeypatch
):
    shuffle_row_counts = []
    original_map_groups = jaccard.map_groups

    def spy_map_groups(df, *args):
        if "tokens" in df.columns:
            shuffle_row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(jaccard, "map_groups", spy_map_groups)
    monkeypatch.setattr(jaccard, "MIN_PASS_BYTES", 400_000, raising=False)
    deduplicated_rows = collect_rows(
        borderline.groupBy("text").min("doc_id").toDF("text", "doc_id")
    )
    pairs = find_similar_pairs(borderline, block_bytes=120_000).collect()
    assert sorted(map(tuple, pairs)) == sorted(plain.links(deduplicated_rows, 5, 75))
    assert max(shuffle_row_counts) < 0.75 * sum(shuffle_row_counts)


def test_groups_match_brute_force_when_every_step_runs_in_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "PASS_BYTES_PER_TOKEN", 0)
    monkeypatch.setattr(
        jaccard, "_total", lambda df, amount: 2 * jaccard.MIN_PASS_BYTES
    )
    documents_df = create_documents_df(
        spark,
        [
            (n, apply_random_edits(generate_words(n % 4, 80), n, n % 5))
            for n in range(60)
        ],
    )
    groups_df = find_near_duplicate_groups(documents_df, block_bytes=30_000).drop(
        "copy_of"
    )
    assert_same_rows(groups_df, plain.near_duplicates(collect_rows(documents_df)))


def test_similarity_threshold_is_inclusive(spark):
    words = generate_words("threshold", 104)
    documents_df = create_documents_df(
        spark, [(length, " ".join(words[:length])) for length in (104, 79, 60)]
    )
    assert find_similar_pairs(documents_df).collect() == [(79, 104, 0.75)]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 39), min_size=1), min_size=1, max_size=25),
    st.sampled_from([30, 75, 100]),
)
def test_exact_trees_match_brute_force_and_hashed_trees_have_no_false_negatives(
    sets, percent
):
    set_ids = range(len(sets))
    tokens = [
        mix64(np.array(sorted(members), np.uint64)).view(np.int64) for members in sets
    ]
    pairs = combinations(set_ids, 2)
    expected = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]

    def find_pairs(leaves):
        join = TreeJoin(percent, spanning=False)
        return sorted(
            tuple(sorted((left.item, right.item)))
            for left, right in join.pairs_within(leaves)
        )

    assert find_pairs(build_exact_leaves(set_ids, set_ids, tokens)) == expected
    assert set(
        find_pairs(
            [
                build_hashed_leaf(i, i, len(sets[i]), hashed_bitmap(tokens[i]))
                for i in set_ids
            ]
        )
    ) >= set(expected)


@pytest.mark.parametrize("own_tokens, links", [(2, 499), (30, 0)])
def test_traversal_is_subquadratic_for_near_duplicates_and_shared_boilerplate(
    monkeypatch, own_tokens, links
):
    comparisons = []
    original_max_overlap = signature_tree.max_overlap
    monkeypatch.setattr(
        signature_tree,
        "max_overlap",
        lambda *nodes: comparisons.append(nodes) or original_max_overlap(*nodes),
    )
    sets = [
        np.append(np.arange(100), 1000 * (n + 1) + np.arange(own_tokens))
        for n in range(500)
    ]
    assert (
        len(
            list(
                TreeJoin(75, spanning=True).pairs_within(
                    build_exact_leaves(range(500), range(500), sets)
                )
            )
        )
        == links
    )
    assert len(comparisons) < 5 * len(sets)


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(7).sample(range(1, 200), 199)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (500, 501), (600, 600), (None, 1)], "a long, b long"
    )
    with ScratchSpace(spark, "test") as scratch:
        component_by_node = dict(connected_components(edges_df, scratch).collect())
    assert component_by_node == dict.fromkeys(range(2, 200), 1) | {501: 500}
