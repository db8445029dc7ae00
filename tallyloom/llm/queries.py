"""Queries that run each operator on a directory of Parquet tables and return one summary row per document or page.

Long outputs are reported as SHA-256 digests, which make two runs cheap to compare. The operators themselves return
the full texts, spans and ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallyloom.llm.class_model import score_documents, train_class_model
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.expressions import text_bytes, text_or_empty
from tallyloom.llm.jaccard import find_near_duplicate_groups
from tallyloom.llm.page_diff import extract_main_text
from tallyloom.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from tallyloom.llm.pieces import PieceModel, audit_encoding
from tallyloom.llm.quality import fit_quality_model, evaluate_quality
from tallyloom.llm.secret_samples import build_labelled_samples
from tallyloom.llm.secret_scan import PATTERN_KINDS, scan_secrets, train_secret_model
from tallyloom.llm.sharding import ShardTree, assign_shards
from tallyloom.llm.spans import format_spans, filter_by_kind
from tallyloom.llm.substrings import remove_repeated_passages
from tallyloom.llm.tables import read_table, read_trusted_ids

SHARDS = 24
FOLDS, HELD_OUT_FOLD = 5, 1

# Per-document storage overhead for the id, in addition to the text.
_ID_BYTES = 8


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, the matched items and a contamination flag."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def shard_placement(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Report each document's size, checksum, shard and slot, and its assignment if one more shard were added."""
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + _ID_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = assign_shards(manifest, ShardTree.regular(shards))
    return assignments.withColumn(
        "grown_shard", ShardTree.regular(shards + 1).shard_of(col("doc_id"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the pattern matches, and a list of all spans."""
    documents = read_table(spark, data_dir, "documents")
    return _build_span_report(
        scan_secrets(documents, train_secret_model(build_labelled_samples(documents))),
        PATTERN_KINDS,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are removed from each document because they duplicate earlier documents.

    Also includes a digest of the remaining words, joined by single spaces.
    """
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's main text, its length, and the line counts from the diff and the markup check."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id",
        "url",
        "text",
        n_chars,
        "n_shared_lines",
        "n_restored_lines",
        "n_marked_lines",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality filter."""
    documents = read_table(spark, data_dir, "documents")
    evaluated = evaluate_quality(
        documents, fit_quality_model(documents, read_trusted_ids(spark, data_dir))
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle count, its near-duplicate group, and the first document with identical text."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's token count, and digests of its token ids and decoded text."""
    audited = audit_encoding(
        read_table(spark, data_dir, "documents"), PieceModel.from_file(model_path)
    )
    return audited.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the four base kinds, and a list of all spans."""
    findings = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        findings, [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on an 80% split. Rows with a null id are used for training."""
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    model = train_class_model(documents.where(~col("held_out")))
    train_tokens = lit(model.token_count).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    spans = col("spans")
    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(spans, base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
