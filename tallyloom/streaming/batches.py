"""Helpers for reading tables as file streams and processing micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyloom.storage import escape_glob
from tallyloom.tables import Table


def read_table_stream(
    spark: SparkSession, table: Table, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream a table's existing files, oldest first, followed by new files as they arrive.

    Each micro-batch reads all pending files, or at most ``max_files``. For order lines, set that limit only
    if file modification times follow row order, since deduplication keeps the record from the earliest batch.
    """
    # By default, Spark ignores a newly added file whose timestamp is over a week older than the newest file's.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A plain path must be a directory, so use a glob pattern to support single-file tables too.
    parent, _, name = table.path(folder).rpartition("/")
    return reader.parquet(f"{escape_glob(parent)}/{{{name}}}")


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from the checkpoint in ``checkpoint_dir``.

    The query triggers every ``interval``, such as ``"30 seconds"``. Without one, it processes all available
    data and stops. The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
