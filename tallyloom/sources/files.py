"""List and scan every file under a path, regardless of name or size.

Spark's own listing silently skips empty files and names that start with ``_`` or ``.``. This module lists paths
through the Hadoop FileSystem API instead, and skips only the marker files left by writers. Locally mounted directories
need no per-file JVM calls: the operating system lists them, and tasks open the files directly.
"""

import logging
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, batched, groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from tallyloom.session import run_concurrently
from tallyloom.storage import Workspace, copy_file, escape_glob, resolve_hadoop_path

logger = logging.getLogger(__name__)

# Commit markers, checksums, directory placeholders, and files or directories that are still being written.
MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|\..+\.crc|.*_\$folder\$|.+\._COPYING_"
)

# Maximum number of files per scan, which bounds the size of the listing broadcast for that scan.
FILES_PER_SCAN = 20_000

# SQL expression for a row's source file path, URL-decoded to match the paths in the listing.
SCANNED_PATH_SQL = "url_decode(replace(_metadata.file_path, '+', '%2B'))"

# Approximate limit on the bytes of local files read per task. Each file also adds a fixed open cost.
BYTES_PER_TASK = 32 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 4096

_LOCAL_SCHEME = "file:"
_MAX_CONCURRENT_COPIES = 16
_LISTING_SCHEMA = pa.schema(
    {
        "file_no": pa.int64(),
        "file_path": pa.string(),
        "modified_ms": pa.int64(),
        "file_length": pa.int64(),
        "scanned_path": pa.string(),
    }
)


@dataclass(frozen=True, slots=True)
class StoredFile:
    """Metadata for one file version. ``file_no`` is assigned oldest first; ``scanned_path`` is the path Spark reads."""

    file_no: int
    file_path: str
    modified_ms: int
    file_length: int
    scanned_path: str

    @property
    def name(self) -> str:
        return self.file_path.rpartition("/")[2]


def list_files(spark: SparkSession, path_or_glob: str) -> list[StoredFile]:
    """Recursively list the files at a path or glob, oldest first. Raise ``FileNotFoundError`` if nothing matches."""
    file_system, pattern = resolve_hadoop_path(spark, path_or_glob)

    def walk(statuses) -> Iterator[tuple[int, str, int]]:
        for status in statuses:
            path = status.getPath()
            path_str = path.toString()
            if MARKER_FILE_PATTERN.fullmatch(path_str.rpartition("/")[2]):
                continue
            if status.isDirectory():
                yield from (
                    _walk_local_dir(path_str)
                    if _is_local_path(path_str)
                    else walk(file_system.listStatus(path))
                )
            else:
                yield status.getModificationTime(), path_str, status.getLen()

    matches = file_system.globStatus(pattern)
    if not matches:
        raise FileNotFoundError(f"Nothing at {path_or_glob}")
    entries = enumerate(sorted(walk(matches)), start=1)
    return [
        StoredFile(file_no, path, modified_ms, length, path)
        for file_no, (modified_ms, path, length) in entries
    ]


def create_listing_df(spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
    """Create a DataFrame of file metadata, replacing ``modified_ms`` with the UTC timestamp ``modified_at``."""
    columns = {
        name: [getattr(file, name) for file in files] for name in _LISTING_SCHEMA.names
    }
    return _with_modified_at(spark.createDataFrame(pa.table(columns, _LISTING_SCHEMA)))


def read_file_contents(files: Sequence[StoredFile], workspace: Workspace) -> DataFrame:
    """Return each file's ``file_no``, ``file_path``, ``modified_at`` and full ``content``. No content is shuffled."""
    spark = workspace.spark
    if files and all(_is_local_path(file.file_path) for file in files):
        df = _read_local_contents(spark, files)
    else:
        df = create_listing_df(
            spark, [file for file in files if not file.file_length]
        ).withColumn("content", lit(b""))
        if files_to_scan := prepare_files_for_scan(files, workspace):
            df = (
                scan_files(spark, files_to_scan, spark.read.format("binaryFile").load)
                .select(df.columns)
                .union(df)
            )
    return df.select("file_no", "file_path", "modified_at", "content")


def prepare_files_for_scan(
    files: Sequence[StoredFile], workspace: Workspace
) -> list[StoredFile]:
    """Return the non-empty files. Spark readers skip hidden files, so those are copied to non-hidden names."""

    def stage_file(file: StoredFile) -> StoredFile:
        staging_path = workspace.path(f"renamed/{file.file_no}{file.name}")
        return replace(
            file, scanned_path=copy_file(workspace.spark, file.file_path, staging_path)
        )

    non_empty_files = {file.file_no: file for file in files if file.file_length}
    hidden_files = [
        file for file in non_empty_files.values() if file.name.startswith(("_", "."))
    ]
    for batch in batched(hidden_files, _MAX_CONCURRENT_COPIES):
        staged_files = run_concurrently(
            workspace.spark, *(partial(stage_file, file) for file in batch)
        )
        non_empty_files |= {file.file_no: file for file in staged_files}
    return list(non_empty_files.values())


def scan_files(
    spark: SparkSession,
    files: Sequence[StoredFile],
    reader: Callable[[list[str]], DataFrame],
) -> DataFrame:
    """Read one or more prepared files with ``reader`` and join their listing metadata. No content is shuffled."""

    def scan_batch(batch: Sequence[StoredFile]) -> DataFrame:
        df = reader([escape_glob(file.scanned_path) for file in batch]).withColumn(
            "scanned_path", expr(SCANNED_PATH_SQL)
        )
        joined_df = df.join(
            broadcast(create_listing_df(spark, batch)), "scanned_path", "left"
        )
        return joined_df.withColumn(
            "file_no",
            expr("coalesce(file_no, raise_error('Not listed: ' || scanned_path))"),
        )

    return reduce(DataFrame.union, map(scan_batch, batched(files, FILES_PER_SCAN)))


def _with_modified_at(df: DataFrame) -> DataFrame:
    modified_at = "timestamp_ntz'1970-01-01 00:00:00' + modified_ms * INTERVAL '0.001' SECOND AS modified_at"
    return df.selectExpr("* EXCEPT (modified_ms)", modified_at)


def _is_local_path(path: str) -> bool:
    return path.startswith(_LOCAL_SCHEME) and not path.startswith(f"{_LOCAL_SCHEME}//")


def _walk_local_dir(directory: str) -> Iterator[tuple[int, str, int]]:
    """Recursively list a local directory. Like Hadoop, follow symlinks and skip missing entries and non-UTF-8 paths."""
    with os.scandir(directory.removeprefix(_LOCAL_SCHEME)) as entries:
        for entry in entries:
            if MARKER_FILE_PATTERN.fullmatch(entry.name):
                continue
            try:
                path, status = (
                    _LOCAL_SCHEME + os.fsencode(entry.path).decode(),
                    entry.stat(),
                )
            except (FileNotFoundError, UnicodeDecodeError) as error:
                logger.warning("Passing over %r: %s", entry.path, error)
                continue
            if entry.is_dir():
                yield from _walk_local_dir(path)
            else:
                yield status.st_mtime_ns // 1_000_000, path, status.st_size


def _read_local_contents(spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
    """Read local files in partitions sized by bytes. A Spark scan would launch one task per 32 files, however small."""

    def read_partition(partition: list[tuple]) -> Iterator[tuple]:
        for file_no, path, modified_ms, length in partition:
            yield file_no, path, modified_ms, (
                Path(path.removeprefix(_LOCAL_SCHEME)).read_bytes() if length else b""
            )

    sc = spark.sparkContext
    offsets = list(
        accumulate(
            (file.file_length + _FILE_OPEN_COST_BYTES for file in files), initial=0
        )
    )
    bytes_per_task = min(BYTES_PER_TASK, offsets[-1] // sc.defaultParallelism + 1)
    partitions = [
        [
            (file.file_no, file.file_path, file.modified_ms, file.file_length)
            for _, file in group
        ]
        for _, group in groupby(
            zip(offsets, files),
            lambda offset_and_file: offset_and_file[0] // bytes_per_task,
        )
    ]
    rdd = sc.parallelize(partitions, len(partitions)).flatMap(read_partition)
    schema = "file_no long, file_path string, modified_ms long, content binary"
    return _with_modified_at(spark.createDataFrame(rdd, schema))
