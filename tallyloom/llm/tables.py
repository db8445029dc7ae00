"""Readers for a corpus directory that stores each table as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents that are labelled high quality and not labelled toxic."""
    labels_df = read_table(spark, data_dir, "labels")
    return labels_df.where((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )
