import random

import pytest
from pyspark.sql.functions import avg, col, expr

from tallyloom.llm import queries
from tallyloom.llm.quality import QualityModel, fit_quality_model, evaluate_quality
from tallyloom.llm.tables import read_table, read_trusted_ids
from tests.llm import plain
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    read_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def measures(row: dict) -> dict:
    return {
        name: value
        for name, value in row.items()
        if name not in ("kept", "score", "text")
    }


def test_metrics_match_brute_force(spark, corpus_dir):
    results = collect_rows(queries.quality_verdicts(spark, corpus_dir))
    assert_same_rows(
        map(measures, results),
        map(plain.quality_measures, read_rows(corpus_dir, "documents")),
    )
    assert all(
        row["kept"] == (not row["base_failed"] and row["score"] >= -0.5)
        for row in results
    )


def test_metrics_match_brute_force_on_repetitive_text(spark):
    rng = random.Random(5)
    separators = [" ", " ", "\n", "  ", "\t", "\r\n", "\x0b", "\x0c"]
    texts = [
        "".join(rng.choice(separators) + rng.choice(["a", "é#"]) for _ in range(length))
        for length in range(100)
    ]
    scored_df = evaluate_quality(
        create_documents_df(spark, enumerate(texts)), QualityModel((0,))
    )
    expected = [
        plain.quality_measures({"doc_id": n, "text": text})
        for n, text in enumerate(texts)
    ]
    assert_same_rows(map(measures, collect_rows(scored_df)), expected)


def test_model_predicts_held_out_labels(spark, sample_dir):
    documents_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        documents_df, read_trusted_ids(spark, sample_dir).where("doc_id % 2 = 0")
    )
    held_out_df = (
        evaluate_quality(documents_df, model)
        .where("doc_id % 2 = 1 AND NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] == 1 and pass_rates[0] <= 0.15


@pytest.mark.parametrize("length, edits", [(60, 0), (60, 1), (300, 6)])
def test_keeps_heavily_duplicated_good_text_and_still_filters_low_quality_text(
    spark, sample_dir, length, edits
):
    rows = read_rows(sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    trusted_ids = {row.doc_id for row in read_trusted_ids(spark, sample_dir).collect()}
    original = min(
        (row for row in rows if row["doc_id"] in trusted_ids),
        key=lambda row: abs(row["text"].count(" ") - length),
    )
    duplicates = [
        (-n, apply_random_edits(original["text"].split(" "), n, edits))
        for n in range(1, len(rows) // 2)
    ]
    documents_df = create_documents_df(
        spark, [*((row["doc_id"], row["text"]) for row in rows), *duplicates]
    )

    model = fit_quality_model(
        documents_df,
        read_trusted_ids(spark, sample_dir).where(col("doc_id") != original["doc_id"]),
    )
    scored_df = (
        evaluate_quality(documents_df, model)
        .where("NOT base_failed")
        .join(labels_df, "doc_id", "left")
    )
    by_category = scored_df.groupBy(
        expr(
            "if(doc_id < 0, 'copy', CASE quality WHEN 0 THEN 'bad' WHEN 1 THEN 'good' END)"
        )
    )
    pass_rates = dict(by_category.agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates["copy"] == pass_rates["good"] == 1 and pass_rates["bad"] <= 0.15


def test_model_does_not_depend_on_partitioning(spark):
    documents_df = create_documents_df(
        spark, [(n, generate_text(max(n, 30), 40)) for n in range(60)]
    )
    trusted_df = documents_df.where("doc_id % 2 = 0")
    assert fit_quality_model(documents_df.coalesce(1), trusted_df) == fit_quality_model(
        documents_df.repartition(7), trusted_df
    )


def test_score_is_mean_log_ratio_regardless_of_length(spark):
    documents_df = create_documents_df(
        spark, [(1, "a " * 500_000), (2, "b " * 1_500_000)]
    )
    model = fit_quality_model(documents_df, documents_df.where("doc_id = 1"))
    scored_df = evaluate_quality(
        create_documents_df(spark, enumerate(["a", "a " * 99, "b b", None])), model
    )
    short_score, long_score, untrusted_score, null_text_score = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert short_score == long_score == pytest.approx(1.386, abs=0.01)
    assert untrusted_score < -4 and null_text_score == 0


def test_only_base_rules_apply_without_trusted_documents(spark):
    documents_df = create_documents_df(
        spark, [(1, generate_text(1, 20)), (2, generate_text(2, 19))]
    )
    scored_df = evaluate_quality(
        documents_df, fit_quality_model(documents_df, documents_df.limit(0))
    )
    assert sorted(scored_df.select("doc_id", "score", "kept").collect()) == [
        (1, 0, True),
        (2, 0, False),
    ]
