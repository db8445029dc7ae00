"""Store the star schema as a directory of append-only Parquet tables."""

import logging
from functools import cached_property, partial
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.session import run_concurrently
from tallyloom.storage import (
    UniqueDirectory,
    Workspace,
    exists,
    qualify_path,
    read_text,
    write_text,
)
from tallyloom.tables import FACT_SALES, STAR_TABLES, Star, Table

logger = logging.getLogger(__name__)

# Metadata files stored next to the tables: the path of a shallow clone's base warehouse, and a marker indicating
# that an order may have multiple fact rows.
_BASE_FILE = "_base"
_LINE_GRAIN_FILE = "_line_grain"


class Warehouse:
    """Append-only tables under ``location``. Supports one writer at a time.

    Stored rows are immutable, so copies are shallow clones: they share the base warehouse's files and store only
    their own new rows and the base path. Cloning is therefore cheap at any size. Writes to a clone never modify the
    base, and no data may be loaded into the base while the clone is in use.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @classmethod
    def trial(cls, spark: SparkSession, copy_of: str | None = None) -> Self:
        """Create a warehouse under the checkpoint root, either empty or as a shallow clone of ``copy_of``."""
        location = Workspace(spark, "warehouse").location
        if copy_of is not None:
            write_text(spark, f"{location}/{_BASE_FILE}", qualify_path(spark, copy_of))
        logger.info("The trial warehouse is %s", location)
        return cls(spark, location)

    @cached_property
    def folders(self) -> list[str]:
        """Directories containing table data: those of the base warehouse, if any, followed by this one."""
        base_file = f"{self.location}/{_BASE_FILE}"
        base_folders = (
            Warehouse(self.spark, read_text(self.spark, base_file)).folders
            if exists(self.spark, base_file)
            else []
        )
        return [*base_folders, self.location]

    def has(self, table: Table) -> bool:
        return bool(self._stored_paths(table))

    def has_one_fact_per_order(self) -> bool:
        return not any(
            exists(self.spark, f"{folder}/{_LINE_GRAIN_FILE}")
            for folder in self.folders
        )

    def allow_several_facts_per_order(self) -> None:
        if self.has_one_fact_per_order():
            write_text(self.spark, f"{self.location}/{_LINE_GRAIN_FILE}", "")

    def create_missing_tables(self) -> list[Table]:
        """Create each missing star table as an empty table with its schema, and return the tables created."""
        missing_tables = [table for table in STAR_TABLES if not self.has(table)]
        run_concurrently(
            self.spark, *(partial(self._create, table) for table in missing_tables)
        )
        return missing_tables

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot of a table. Fails if the table does not exist."""
        return self._read(self.spark, table)

    def star(self) -> Star:
        """Return the current snapshot. Fact files are listed before dimensions, so all foreign keys resolve."""
        return self.star_of(self.read(FACT_SALES))

    def star_of(self, facts: DataFrame) -> Star:
        """Build a star from the dimensions and a subset of the stored facts, such as one micro-batch."""
        return Star(
            lambda table: facts if table is FACT_SALES else self.read(table),
            self.has_one_fact_per_order(),
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Write rows to a staging directory, then move the files into the table.

        Staging ensures that partial output from an interrupted write is never published by a later one. A failure
        during the move leaves only complete files in the table, and rerunning the load adds just the missing rows.
        """
        conformed_df = df.selectExpr(
            *(
                f"cast({name} AS {sql_type}) AS {name}"
                for name, sql_type in table.types.items()
            )
        )
        staging = UniqueDirectory(self.spark, f"{self.location}/_staging", table.name)
        try:
            conformed_df.write.parquet(staging.location)
            staging.move_files_to(table.path(self.location))
        finally:
            staging.remove()

    def highest_id(self, table: Table) -> int:
        """Return the maximum id, used as the offset for new ids, or 0 if the table is empty.

        Uses Parquet footer statistics, and falls back to scanning the ids only if an external writer omitted them.
        """
        try:
            return (
                self._read(self._footer_session, table).agg(F.max("id")).first()[0] or 0
            )
        except (Py4JJavaError, PySparkException):
            logger.info(
                "The footers of %s do not give its highest id, so the table is scanned",
                table.name,
            )
            return self.read(table).agg(F.max("id")).first()[0] or 0

    @cached_property
    def _footer_session(self) -> SparkSession:
        """A separate session for the V2 reader with aggregate pushdown, so that other reads are unaffected."""
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return session

    def _read(self, session: SparkSession, table: Table) -> DataFrame:
        paths = self._stored_paths(table) or [table.path(self.location)]
        return session.read.schema(table.schema).parquet(*paths)

    def _create(self, table: Table) -> None:
        self.append(table, table.empty(self.spark))

    def _stored_paths(self, table: Table) -> list[str]:
        return [
            path for path in map(table.path, self.folders) if exists(self.spark, path)
        ]


def read_star(spark: SparkSession, location: str) -> Star:
    """Read the current snapshot of the warehouse at ``location``."""
    return Warehouse(spark, location).star()
