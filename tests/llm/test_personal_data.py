"""Tests for PII detection and redaction. All addresses, accounts and numbers are synthetic or published examples."""

import random

from tallyloom.llm import queries
from tallyloom.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm import plain
from tests.llm.corpus import create_documents_df, read_rows
from tests.support import assert_same_rows


def generate_fuzz_texts() -> list[str]:
    fragments = [
        "4111 1111 1111 1111",
        "1.2.3",
        "255.",
        "256",
        "0000000000001",
        "+49",
        "555 0143",
        "a@b.c",
        "order",
    ]
    rng = random.Random(4)
    return [
        "".join(rng.choices([*fragments, *"@.-+( x7é😀﻿"], k=60)) for _ in range(400)
    ]


def detect_pii_spans(spark, *texts: str) -> list[list[tuple]]:
    rows = (
        find_personal_data(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_base_spans_match_reference_regexes(spark, corpus_dir):
    expected = [
        plain.build_span_report(row, plain.PERSONAL_RULES)
        for row in read_rows(corpus_dir, "documents")
    ]
    assert_same_rows(
        queries.personal_data_findings(spark, corpus_dir).drop("spans"), expected
    )


def test_base_spans_match_reference_on_fuzzed_input(spark):
    rows = find_personal_data(
        create_documents_df(spark, enumerate(generate_fuzz_texts()))
    ).collect()
    assert {span.kind for row in rows for span in row.spans} == set(
        plain.PERSONAL_RULES
    )
    for row in rows:
        assert [span[:3] for span in row.spans] == plain.spans(
            row.text, plain.PERSONAL_RULES
        )


def test_redaction_replaces_overlapping_spans_and_preserves_other_text(spark):
    texts = [*generate_fuzz_texts(), None, "", "é a@b.cd " * 20_000]
    redacted_df = redact_personal_data(create_documents_df(spark, enumerate(texts)))
    assert dict(redacted_df.collect()) == dict(enumerate(map(plain.redacted, texts)))


def test_iban_requires_valid_check_digits(spark):
    assert detect_pii_spans(
        spark,
        "to GB82 WEST 1234 5698 7654 32 NOW",
        "NL91ABNA0417164300",
        "NL92ABNA0417164300",
    ) == [
        [("iban", "GB82 WEST 1234 5698 7654 32", 0.85)],
        [("iban", "NL91ABNA0417164300", 0.85)],
        [],
    ]


def test_low_confidence_matches_require_supporting_context(spark):
    expected_by_text = {
        "SSN: 078-05-1120": [("ssn", "078-05-1120", 0.65)],
        "078-05-1120": [],
        "SSN: 666-05-1120": [],
        "ssn or order 078-05-1120": [],
        "ssn" + " filler" * 10 + " 078-05-1120": [],
        "(202) 555-0143 is my phone": [("local_phone", "(202) 555-0143", 0.65)],
        "(202) 555-0143 saxophone": [],
        "social insurance 046 454 286": [("insurance_number", "046 454 286", 0.65)],
        "social insurance 046 454 287": [],
    }
    assert detect_pii_spans(spark, *expected_by_text) == list(expected_by_text.values())


def test_context_adjusts_base_span_score_without_dropping_span(spark):
    scores = [
        spans[0][2]
        for spans in detect_pii_spans(
            spark, "1.2.3.4", "host 1.2.3.4", "version 1.2.3.4"
        )
    ]
    assert scores == [0.75, 1.0, 0.55]
