import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tallyloom.llm import queries
from tallyloom.llm.class_model import DISCOUNT, score_documents, train_class_model
from tallyloom.llm.exchange import find_best_class, log_likelihood
from tests.llm import plain
from tests.llm.corpus import create_documents_df, read_rows
from tests.support import assert_same_rows, collect_rows

END = " "
PARTS_OF_SPEECH = [
    ["the", "a", "one"],
    ["red", "old", "big", "shy"],
    ["cat", "dog", "fox", "owl", "elk"],
]


def generate_phrases(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


@pytest.fixture(scope="module")
def training_texts() -> list[str]:
    return [*(generate_phrases(n, 6) for n in range(100)), "the rare rare word", ""]


@pytest.fixture(scope="module")
def grammar_model(spark, training_texts):
    return train_class_model(
        create_documents_df(spark, enumerate(training_texts)), classes=6, passes=8
    )


def test_base_scores_match_brute_force(spark, corpus_dir, sample_dir):
    documents = read_rows(corpus_dir, "documents")
    for row in documents:
        row["held_out"] = (
            row["doc_id"] is not None
            and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1
        )
        row["tokens"] = [*plain.split_lowercase_words(row["text"]), END]
    counts = Counter(
        token for row in documents if not row["held_out"] for token in row["tokens"]
    )
    total = counts.total()
    expected = [
        {
            "doc_id": row["doc_id"],
            "held_out": row["held_out"],
            "n_tokens": len(row["tokens"]),
            "n_known": sum(token in counts for token in row["tokens"]),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for t in row["tokens"]
            ),
        }
        for row in documents
    ]
    scores_df = queries.language_model_scores(spark, corpus_dir)
    assert_same_rows(scores_df.drop("score", "perplexity"), expected)
    assert all(-math.inf < row["score"] < 0 for row in collect_rows(scores_df))
    if corpus_dir == sample_dir:
        model_score, base_score = (
            scores_df.where("held_out").groupBy().sum("score", "base_score").first()
        )
        assert model_score > base_score


def test_exchange_clustering_separates_parts_of_speech(grammar_model):
    classes = [
        set(grammar_model.classes_of(" ".join(words))) for words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, classes)) == len(set.union(*classes))


def test_scores_combine_transition_and_emission_probabilities(
    spark, grammar_model, training_texts
):
    word_counts = Counter(word for text in training_texts for word in text.split())
    bigrams = Counter(
        pair
        for text in training_texts
        for pair in pairwise([0, *grammar_model.classes_of(text), 0])
    )
    class_counts = Counter(prev_class for prev_class, _ in bigrams.elements())
    class_vocab_sizes = Counter(grammar_model.classes_of(" ".join(word_counts)))

    def compute_expected_score(text: str) -> float:
        classes, score = grammar_model.classes_of(text), 0
        for prev_class, next_class in pairwise([0, *classes, 0]):
            prior = (class_counts[next_class] + 1) / (class_counts.total() + 6)
            score += math.log10(
                (bigrams[prev_class, next_class] + prior)
                / (class_counts[prev_class] + 1)
            )
        for word, class_id in zip(text.lower().split(), classes):
            count = (
                word_counts[word] - DISCOUNT
                if word in word_counts
                else DISCOUNT * class_vocab_sizes[class_id] + 1
            )
            score += math.log10(count / (class_counts[class_id] + 1))
        return score

    texts = ["The red fox", "fox red the", "a rare unseen word", ""]
    rows = (
        score_documents(create_documents_df(spark, enumerate(texts)), grammar_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(compute_expected_score, texts))
    )
    assert rows[0].perplexity * 10 < rows[1].perplexity
    assert grammar_model.transitions().sum(axis=1) == pytest.approx(np.ones(6))


def test_classes_do_not_depend_on_partitioning(
    spark, grammar_model, training_texts, configure
):
    configure("spark.sql.shuffle.partitions", 11)
    documents_df = create_documents_df(spark, enumerate(training_texts)).repartition(3)
    assert np.array_equal(
        train_class_model(documents_df, classes=6, passes=8).classes,
        grammar_model.classes,
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = train_class_model(create_documents_df(spark, []), passes=1)
    row = score_documents(
        create_documents_df(spark, [(1, "some words")]), model
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and math.isfinite(
        row.score
    )


@pytest.mark.parametrize("seed", range(20))
def test_best_class_maximizes_recomputed_log_likelihood(seed):
    rng = np.random.default_rng(seed)
    sequence = np.concatenate(([0], rng.integers(1, 9, 80), [0]))
    classes = np.append(0, rng.integers(1, 4, 8))
    symbol = sequence[1]

    def count_bigrams(symbol_class: int) -> np.ndarray:
        class_sequence = np.where(sequence == symbol, symbol_class, classes[sequence])
        return np.bincount(
            4 * class_sequence[:-1] + class_sequence[1:], minlength=16
        ).reshape(4, 4)

    is_symbol = sequence == symbol
    next_counts = np.bincount(
        classes[sequence[1:][is_symbol[:-1] & ~is_symbol[1:]]], minlength=4
    )
    prev_counts = np.bincount(
        classes[sequence[:-1][is_symbol[1:] & ~is_symbol[:-1]]], minlength=4
    )
    best_class = find_best_class(
        count_bigrams(classes[symbol]),
        classes[symbol],
        next_counts,
        prev_counts,
        (is_symbol[1:] & is_symbol[:-1]).sum(),
    )
    assert log_likelihood(count_bigrams(best_class)) == pytest.approx(
        max(log_likelihood(count_bigrams(n)) for n in range(1, 4))
    )
