"""Convert raw documents to token IDs: quality filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All stages handle nulls,
duplicate rows, extra columns and empty input. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyloom.llm.decontamination import remove_contaminated
from tallyloom.llm.jaccard import drop_near_duplicates
from tallyloom.llm.personal_data import redact_personal_data
from tallyloom.llm.pieces import PieceModel, encode_documents
from tallyloom.llm.quality import fit_quality_model, remove_low_quality
from tallyloom.llm.tables import read_table, read_trusted_ids
from tallyloom.session import build_session
from tallyloom.storage import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or unlike the trusted set. Null and empty texts count as short."""
    return remove_low_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per group of exact or near duplicates. Rows with no ID or no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more. Null and empty texts are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``. Null text stays null."""
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token IDs, byte offsets, and digests of the IDs and the decoded text. Null text is treated as empty."""
    return encode_documents(docs, PieceModel.from_file(), audit=True)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output under ``spark.checkpoint.dir``."""
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus_stages") as workspace:
        for name, stage in intermediate_stages:
            docs = workspace.materialize(stage(spark, docs, sf_dir), name)
        return Workspace(spark, "corpus").materialize(
            last_stage(spark, docs, sf_dir), last_name
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
