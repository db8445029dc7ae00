"""All keys and passwords in this module are synthetic test data."""

import random
import string

import pytest

from tallyloom.llm import queries
from tallyloom.llm.secret_samples import build_labelled_samples
from tallyloom.llm.secret_scan import scan_secrets, train_secret_model
from tallyloom.llm.tables import read_table
from tests.llm import plain
from tests.llm.corpus import create_documents_df, read_rows
from tests.support import assert_same_rows

NON_SECRET_IDENTIFIERS = """
    getElementsByTagName XMLHttpRequestUpload AbstractSingletonProxyFactoryBean maximum_retry_interval_seconds
    DEFAULT_CONNECTION_TIMEOUT src/main/resources/templates background-attachment internationalization
    Donaudampfschifffahrtsgesellschaft convertUtf8ToLatin1 quarterly_report_2024 IndexOutOfBoundsException
    kubernetes-dashboard-amd64 usr/local/lib/python3 componentWillReceiveProps 4111111111111111
""".split()


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_secret_model(
        build_labelled_samples(read_table(spark, sample_dir, "documents"))
    )


def find_flagged_tokens(spark, model, tokens: list[str]) -> list[str]:
    results = scan_secrets(
        create_documents_df(spark, [(0, f"é {token}.") for token in tokens]), model
    ).collect()
    return [
        row.text[span.start : span.end]
        for row in results
        for span in row.spans
        if span.kind == "random"
    ]


def test_pattern_spans_match_reference_regexes(spark, corpus_dir):
    expected = [
        plain.build_span_report(row, plain.SECRET_RULES)
        for row in read_rows(corpus_dir, "documents")
    ]
    assert_same_rows(queries.secret_findings(spark, corpus_dir).drop("spans"), expected)


def test_pattern_spans_match_reference_on_fuzzed_text(spark, model):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "ſecret",
        "AKIA",
        "0123456789abcdef",
        "ABCDEF12",
    ]
    fragments += "=:'\" \n😀."
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(200)]
    results = scan_secrets(
        create_documents_df(spark, enumerate(texts)), model
    ).collect()
    assert {span.kind for row in results for span in row.spans} == {
        *plain.SECRET_RULES,
        "random",
    }
    for row in results:
        assert [span[:3] for span in row.spans if span.kind != "random"] == plain.spans(
            row.text, plain.SECRET_RULES
        )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_unseen_random_strings(spark, model, alphabet):
    rng = random.Random(3)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(28, 48))) for _ in range(300)]
    flagged = find_flagged_tokens(spark, model, keys)
    assert set(flagged) <= set(keys) and len(flagged) >= 0.9 * len(keys)


def test_does_not_flag_ordinary_identifiers_or_prose(spark, model, sample_dir):
    assert find_flagged_tokens(spark, model, NON_SECRET_IDENTIFIERS) == []
    results = (
        scan_secrets(read_table(spark, sample_dir, "documents"), model)
        .select("spans")
        .collect()
    )
    assert not [
        row for row in results if {span.kind for span in row.spans} == {"random"}
    ]


def test_training_labels_determine_flagged_tokens(spark):
    rows = [
        ("ababababab", True),
        ("cdcdcdcdcd", False),
        ("adadadadad", False),
        (None, True),
        ("cdcd", None),
    ] * 20
    samples_df = spark.createDataFrame(rows, "value string, is_secret boolean")
    tokens = ["ab" * 10, "cd" * 10]
    assert find_flagged_tokens(spark, train_secret_model(samples_df), tokens) == [
        "ab" * 10
    ]
    assert (
        find_flagged_tokens(spark, train_secret_model(samples_df.limit(0)), tokens)
        == []
    )
