import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import queries
from tallyloom.llm.decontamination import find_contamination, remove_contaminated
from tallyloom.llm.suffix_array import NO_WORD, SuffixArray
from tallyloom.llm.tables import read_table
from tests.llm import plain
from tests.llm.corpus import (
    create_documents_df,
    create_table_df,
    generate_words,
    read_rows,
    generate_text,
)
from tests.support import assert_same_rows


def test_contamination_matches_brute_force(spark, corpus_dir):
    expected = plain.compute_contamination(
        read_rows(corpus_dir, "documents"), read_rows(corpus_dir, "benchmark")
    )
    assert_same_rows(
        queries.benchmark_contamination(spark, corpus_dir).drop("longest_match"),
        expected,
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(1, 4),
)
def test_suffix_array_finds_exactly_the_maximal_matches(text, pattern, min_length):
    text, pattern = [*text, 3], [*pattern, NO_WORD]
    assert SuffixArray(np.array(text), len(text)).order.tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )

    expected = []
    for text_start in range(len(text)):
        for pattern_start in range(len(pattern)):
            length = next(
                i
                for i in range(len(pattern))
                if text[text_start + i] != pattern[pattern_start + i]
            )
            if (
                length >= min_length
                and text[text_start - 1] != pattern[pattern_start - 1]
            ):
                expected.append([text_start, pattern_start, length])
    suffix_array = SuffixArray(np.array(text), len(pattern) - 1)
    assert (
        sorted(
            suffix_array.maximal_matches(
                np.array(pattern), np.full(len(pattern), min_length)
            ).tolist()
        )
        == expected
    )


def test_matches_report_full_length_and_offsets(spark):
    item_words = generate_words("item", 40)
    documents_df = create_documents_df(
        spark, [(1, " ".join(["x"] * 7 + item_words[4:24] + ["y"] + item_words[25:37]))]
    )
    row = find_contamination(
        documents_df, create_table_df(spark, "benchmark", [(8, " ".join(item_words))])
    ).first()
    assert [match.asDict() for match in row.matches] == [
        {"start": 7, "end": 27, "item_id": "8", "item_start": 4}
    ]
    assert (row.n_words, row.n_hit, row.longest_match, row.item_ids) == (
        40,
        20,
        20,
        ["8"],
    )


def test_five_percent_contamination_threshold_is_inclusive(spark):
    item_text = " ".join(generate_words("item", 13))
    documents_df = create_documents_df(
        spark, [(n, item_text + " x" * (n - 13)) for n in (260, 261)]
    )
    result_df = find_contamination(
        documents_df, create_table_df(spark, "benchmark", [(1, item_text)])
    )
    assert dict(result_df.select("doc_id", "contaminated").collect()) == {
        260: True,
        261: False,
    }


def test_multi_block_benchmark_matches_single_block_result(spark):
    rng = random.Random(1)
    documents_df = create_documents_df(
        spark, [(n, " ".join(rng.choices("abc", k=60))) for n in range(30)]
    )
    benchmark_df = create_table_df(
        spark,
        "benchmark",
        [(n, " ".join(rng.choices("abc", k=3 + n))) for n in range(12)],
    )
    expected = find_contamination(documents_df, benchmark_df, window=5).collect()
    assert sum(len(row.item_ids) for row in expected) > 100
    assert sorted(
        find_contamination(
            documents_df, benchmark_df, window=5, block_bytes=80
        ).collect()
    ) == sorted(expected)


def test_additional_blocks_store_one_row_per_matching_text_without_copying_corpus(
    spark,
):
    items = [(n, generate_text(("item", n), 20)) for n in range(12)]
    documents_df = create_documents_df(
        spark,
        [(n, items[n % 12][1] if n < 60 else generate_text(n, 20)) for n in range(200)],
    )
    block_bytes = sum(len(text.encode()) for _, text in items) // 2
    clean_df = remove_contaminated(
        documents_df,
        create_table_df(spark, "benchmark", items),
        block_bytes=block_bytes,
    )
    assert_same_rows(clean_df, documents_df.where("doc_id >= 60"))
    materialized_df = spark.read.parquet(*clean_df.inputFiles())
    assert materialized_df.columns == [
        "digest",
        "matches",
    ] and 0 < materialized_df.count() <= len(items)


def test_multi_block_benchmark_preserves_edge_case_rows_and_columns(
    spark, awkward_corpus
):
    documents_df, benchmark_df = (
        read_table(spark, awkward_corpus, name) for name in ("documents", "benchmark")
    )
    documents_df = documents_df.withColumns(
        {"digest": documents_df["doc_id"], "further": documents_df["doc_id"]}
    )
    block_bytes = (
        sum(
            len(text or "")
            for text in {
                item["text"] for item in read_rows(awkward_corpus, "benchmark")
            }
        )
        // 2
    )
    clean_df = remove_contaminated(documents_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == documents_df.columns
    assert_same_rows(clean_df, remove_contaminated(documents_df, benchmark_df))


def test_empty_benchmark_produces_no_matches(spark):
    row = find_contamination(
        create_documents_df(spark, [(1, "some words")]),
        create_table_df(spark, "benchmark", []),
    ).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
