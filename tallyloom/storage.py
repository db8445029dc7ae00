"""File and directory utilities for shared cluster storage, built on the Hadoop FileSystem API."""

import logging
import re
import tempfile
import uuid
from contextlib import closing
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import is_local

logger = logging.getLogger(__name__)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, so that it resolves identically in later sessions."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file and return the fully qualified path of the copy."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    return qualify_path(spark, target)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate tables, configured by ``spark.checkpoint.dir``.

    Falls back to a temporary directory only in local mode, where all tasks share one disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a job's side output as Parquet and read it back. The path must not already exist."""
    rows.write.parquet(path)
    logger.info("Wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class UniqueDirectory:
    """A uniquely named directory. These are the only directories this package deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.spark = spark
        self._location = f"{parent}/{prefix}_{uuid.uuid4().hex}"

    @property
    def location(self) -> str:
        return self._location

    def move_files_to(self, target: str) -> None:
        """Move part files, in order, to a directory on the same file system. A new target is created atomically."""
        file_system, target_path = resolve_hadoop_path(self.spark, target)
        moves = [(self._location, target)]
        if file_system.exists(target_path):
            part_files = sorted(
                glob_paths(self.spark, f"{escape_glob(self._location)}/part-*")
            )
            moves = [
                (part_file, f"{target}/{part_file.rpartition('/')[2]}")
                for part_file in part_files
            ]
        for source, destination in moves:
            _rename(self.spark, source, destination)

    def remove(self) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self._location)
        file_system.delete(hadoop_path, True)


class Workspace(UniqueDirectory):
    """A scratch directory under the checkpoint root for one job's intermediate output.

    When used as a context manager, it is deleted on exit. Otherwise it is retained, which is required
    when a returned DataFrame still reads from it.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, get_checkpoint_root(spark), f"tallyloom_{label}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def materialize(
        self, rows: DataFrame, name: str, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, so they are computed once and survive executor loss."""
        rows.write.parquet(self.path(name), partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def report(self, rows: DataFrame, name: str, description: str) -> int:
        """Write rejected rows and return their count. If there are any, log a warning with the count and path."""
        count = self.materialize(rows, name).count()
        if count:
            logger.warning("%s: %d, listed in %s", description, count, self.path(name))
        return count


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _rename(spark: SparkSession, source: str, destination: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"Could not move {source} to {destination}")
