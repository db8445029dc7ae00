import pytest

import corpus_pipeline
from tallyloom.llm import queries
from tallyloom.llm.tables import read_table
from tests.llm import plain
from tests.llm.corpus import read_rows
from tests.support import assert_same_rows


def expected_quality(rows: list[dict], spark, folder: str) -> list[dict]:
    passing_keys = {
        (row.doc_id, row.n_words)
        for row in queries.quality_verdicts(spark, folder).where("kept").collect()
    }
    return [
        row
        for row in rows
        if (row["doc_id"], len(plain.split_words(row["text"]))) in passing_keys
    ]


def expected_near_duplicates(rows: list[dict], spark, folder: str) -> list[dict]:
    groups = zip(rows, plain.near_duplicates(rows))
    canonical_rows = [
        row
        for row, group in groups
        if row["doc_id"] is not None and group["component_id"] == row["doc_id"]
    ]
    deduplicated_rows = {(row["doc_id"], row["text"]): row for row in canonical_rows}
    return [
        *deduplicated_rows.values(),
        *(row for row in rows if row["doc_id"] is None),
    ]


def expected_decontamination(rows: list[dict], spark, folder: str) -> list[dict]:
    results = plain.compute_contamination(rows, read_rows(folder, "benchmark"))
    return [row for row, result in zip(rows, results) if not result["contaminated"]]


def expected_personal_data(rows: list[dict], spark, folder: str) -> list[dict]:
    texts = [plain.redacted(row["text"]) for row in rows]
    return [
        row | {"text": text, "n_chars": None if text is None else len(text)}
        for row, text in zip(rows, texts)
    ]


EXPECTED = {
    "quality": expected_quality,
    "near_duplicates": expected_near_duplicates,
    "decontamination": expected_decontamination,
    "personal_data": expected_personal_data,
}


@pytest.mark.parametrize("name", EXPECTED)
def test_each_stage_handles_edge_case_rows_and_preserves_schema(
    spark, awkward_corpus, name
):
    documents_df = read_table(spark, awkward_corpus, "documents")
    rows = read_rows(awkward_corpus, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, awkward_corpus)
    expected = EXPECTED[name](rows, spark, awkward_corpus)
    assert result_df.dtypes == documents_df.dtypes and expected != rows
    assert_same_rows(result_df, expected)


def test_tokenize_stage_encodes_all_edge_case_rows(spark, awkward_corpus):
    encoded_df = corpus_pipeline.tokenize(
        spark, read_table(spark, awkward_corpus, "documents"), awkward_corpus
    )
    valid_df = encoded_df.where("size(ids) = n_tokens AND size(offsets) = n_tokens + 1")
    expected_df = queries.token_round_trip(spark, awkward_corpus)
    assert_same_rows(valid_df.select(expected_df.columns), expected_df)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    assert [name for name, _ in corpus_pipeline.STAGES] == [*EXPECTED, "tokens"]
    rows = read_rows(corpus_dir, "documents")
    for reference_stage in EXPECTED.values():
        rows = reference_stage(rows, spark, corpus_dir)
    expected = [
        {
            "doc_id": row["doc_id"],
            "text": row["text"],
            "decoded_sha256": plain.sha256(row["text"]),
        }
        for row in rows
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir).select(
            "doc_id", "text", "decoded_sha256"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "query",
    [queries.secret_findings, queries.quality_verdicts, queries.personal_data_findings],
)
def test_native_scans_avoid_python_udfs_and_shuffles(spark, sample_dir, query, capsys):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "struct<doc_id:bigint,text:string>" in plan
    assert not [node for node in ("Python", "Arrow", "Exchange") if node in plan]
