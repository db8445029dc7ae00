"""Streaming ingestion of extracts into the warehouse.

Each micro-batch runs as a regular load, recorded in ``load_log`` under the stream name and batch ID.
The stream is stateless and has no watermark. Orders are deduplicated against the fact table itself,
so late-arriving orders are never dropped and replaying a batch adds no duplicates.
"""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.plans.loader import load
from tallyloom.plans.loads import load_files
from tallyloom.sources.extract import DEFAULT_LAYOUT, Extract, Layout
from tallyloom.sources.files import StoredFile, list_files, create_listing_df
from tallyloom.sources.warehouse import Warehouse
from tallyloom.storage import Workspace
from tallyloom.streaming.batches import for_each_batch
from tallyloom.tables import LOAD_FILES


def ingest(
    warehouse: Warehouse,
    stream_df: DataFrame,
    extract_fn: Callable[[DataFrame], Extract],
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of source rows into the warehouse. ``extract_fn`` is the source's ``extract`` function."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        load(warehouse, extract_fn(batch_df), load_name=f"{name} {batch_id}")

    return for_each_batch(
        stream_df, load_batch, _progress_dir(warehouse, name), interval=interval
    )


def ingest_folder(
    warehouse: Warehouse,
    source_path: str,
    layout: Layout = DEFAULT_LAYOUT,
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Poll ``source_path`` for new CSV files and workbooks, and load at most ``max_files`` per load.

    Spark's file source would miss hidden, empty and overwritten files, so the stream only triggers polling. Progress
    is tracked in the ``load_files`` table: a file is skipped if its path, modification time and size match an entry.
    """

    def load_new_files(_batch_df: DataFrame, _batch_id: int) -> None:
        files = _filter_unloaded_files(
            warehouse, list_files(warehouse.spark, source_path)
        )
        for file_batch in batched(files, max_files or max(len(files), 1)):
            load_files(
                warehouse, file_batch, layout, load_name=f"files under {source_path}"
            )

    trigger_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_batch(
        trigger_df,
        load_new_files,
        Workspace(warehouse.spark, "clock").location,
        interval=interval,
    )


def _filter_unloaded_files(
    warehouse: Warehouse, files: Sequence[StoredFile]
) -> Sequence[StoredFile]:
    if not warehouse.has(LOAD_FILES):
        return files
    join_keys = ["file_path", "modified_at", "file_length"]
    unloaded_df = create_listing_df(warehouse.spark, files).join(
        warehouse.read(LOAD_FILES), join_keys, "left_anti"
    )
    file_numbers = set(unloaded_df.select("file_no").toArrow()["file_no"].to_pylist())
    return [file for file in files if file.file_no in file_numbers]


def _progress_dir(warehouse: Warehouse, name: str) -> str:
    """Return the stream's checkpoint path. It is inside the warehouse, so both are moved or restored together."""
    return f"{warehouse.location}/_progress/{name}"
