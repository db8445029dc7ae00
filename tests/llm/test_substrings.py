import random

import pytest

from tallyloom.llm import cells, queries
from tallyloom.llm.substrings import remove_repeated_passages
from tests.llm import plain
from tests.llm.corpus import create_documents_df, generate_words, read_rows
from tests.support import assert_same_rows, collect_rows


def test_repeated_passages_match_brute_force(spark, corpus_dir):
    expected = plain.find_repeated_passages(read_rows(corpus_dir, "documents"))
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)


def test_detects_passages_at_any_offset_with_fifty_word_minimum(spark):
    sources = [generate_words(n, 120) for n in range(52)]
    copies = [
        ["x"] * (n % 7) + words[n // 2 : n // 2 + 49 + n % 2] + ["y"]
        for n, words in enumerate(sources)
    ]
    # Sources and copies are in different partitions, so they can only be matched through their anchors.
    sources_df = create_documents_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(sources)]
    )
    documents_df = sources_df.union(
        create_documents_df(
            spark, [(100 + n, " ".join(words)) for n, words in enumerate(copies)]
        )
    )
    modified_rows = (
        remove_repeated_passages(documents_df).where("n_removed > 0").collect()
    )
    assert {row.doc_id: row.repeats for row in modified_rows} == {
        100 + n: [(n % 7, n % 7 + 50)] for n in range(1, 52, 2)
    }


@pytest.mark.parametrize(
    ("min_words", "in_two_hops"), [(1, False), (6, False), (9, True)]
)
def test_dense_overlapping_repeats_match_brute_force(
    spark, monkeypatch, min_words, in_two_hops
):
    if in_two_hops:
        monkeypatch.setattr(cells, "RECORDS_PER_CELL", 30)
        monkeypatch.setattr(cells, "MAX_FAN_OUT", 8)
    rng = random.Random(min_words)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("abc", k=rng.randrange(70))))
        for _ in range(80)
    ]
    documents_df = create_documents_df(spark, rows).repartition(16)
    actual = [
        {name: row[name] for name in ("doc_id", "n_words", "n_removed")}
        | {"kept_sha256": plain.sha256(" ".join(row.text.split()))}
        for row in remove_repeated_passages(documents_df, min_words).collect()
    ]
    assert_same_rows(
        actual, plain.find_repeated_passages(collect_rows(documents_df), min_words)
    )


def test_preserves_whitespace_around_removed_passages(spark):
    documents_df = create_documents_df(
        spark, [(1, "a b c"), (2, "é\n\na  b\tc\nend a b c"), (3, None)]
    )
    deduplicated_df = remove_repeated_passages(documents_df, min_words=3)
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: "a b c",
        2: "é\n\n\nend ",
        3: None,
    }
