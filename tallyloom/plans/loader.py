"""Incrementally load new dimension members and facts from extracts into the warehouse.

Parquet has no transactions, so the load is idempotent instead. Dimensions are written before facts,
only complete files are committed to a table, and each step inserts only missing rows. A load interrupted
at any point can be completed by rerunning it, and rerunning a completed load adds no members or facts.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyloom.operators.cleaning import IS_VALID, MEASURES
from tallyloom.operators.dimensions import (
    DIMENSIONS,
    NATURAL_KEYS,
    Dimension,
    find_new_members,
    resolve_dimension_keys,
)
from tallyloom.operators.facts import Grain, denormalize_facts, get_lines_to_insert
from tallyloom.operators.ordering import NumberedRows, assign_sequential_ids
from tallyloom.session import run_concurrently
from tallyloom.sources.extract import Extract
from tallyloom.sources.warehouse import Warehouse
from tallyloom.storage import Workspace
from tallyloom.tables import FACT_SALES, LOAD_LOG, LOAD_PROBLEMS, Star

logger = logging.getLogger(__name__)


@dataclass
class SourceCounts:
    """Row counts by load outcome for one source, where ``valid = inserted + skipped + errors``.

    ``errors`` counts valid lines without an order id. ``unusable`` counts whole files or records that
    produced no lines; they are listed in the ``load_problems`` table.
    """

    source: str
    extracted: int = 0
    valid: int = 0
    inserted: int = 0
    skipped: int = field(init=False)
    errors: int = 0
    unusable: int = 0

    def __post_init__(self) -> None:
        self.skipped = self.valid - self.inserted - self.errors


@dataclass(frozen=True)
class LoadResult:
    """The result of a completed load. Inserted fact ids start at ``highest_earlier_fact_id + 1``."""

    warehouse: Warehouse
    counts: tuple[SourceCounts, ...]
    highest_earlier_fact_id: int
    loaded_at: str

    def additions(self) -> Star:
        """Return the star schema filtered to the facts inserted by this load."""
        first_id = self.highest_earlier_fact_id + 1
        last_id = self.highest_earlier_fact_id + sum(
            counts.inserted for counts in self.counts
        )
        return self.warehouse.star().where(col("id").between(first_id, last_id))

    def added_facts(self) -> DataFrame:
        """Read the inserted facts back from the warehouse, joined with their dimension attributes."""
        star = self.additions()
        return denormalize_facts(star.facts, star)


def load(
    warehouse: Warehouse,
    *extracts: Extract,
    grain: Grain = Grain.ORDER,
    load_name: str = "batch",
    account: Callable[[DataFrame, LoadResult], None] | None = None,
) -> LoadResult:
    """Insert the extracts' new dimension members and orders into the warehouse, creating any missing tables.

    The result matches loading the extracts sequentially: the earliest extract takes precedence for duplicate
    order ids and members. Ids are assigned in arrival order without gaps. Row counts or the failure are
    appended to the ``load_log`` table under ``load_name``, and failures are re-raised. After the facts are written,
    the ``account`` callback receives the materialized extract rows, so it does not need to decode them again.
    """
    load_logger = _LoadLogger(
        warehouse, load_name, loaded_at=f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}"
    )
    try:
        with Workspace(warehouse.spark, "load") as workspace:
            batch, result = _load(warehouse, extracts, grain, workspace, load_logger)
            if account:
                account(batch, result)
    except Exception as error:
        load_logger.failed(error)
        raise
    load_logger.finished(result.counts)
    return result


def add_members(
    warehouse: Warehouse,
    dimension: Dimension,
    lines: DataFrame,
    order: str,
    workspace: Workspace,
) -> int:
    """Append the new dimension members found in the valid ``lines``, and return the previous maximum id."""
    max_id = warehouse.highest_id(dimension.table)
    new_members = find_new_members(
        dimension, lines, warehouse.read(dimension.table), order
    )
    numbered = assign_sequential_ids(
        new_members, [order], workspace, f"new_{dimension.name}_members", after=max_id
    )
    if numbered.row_count:
        warehouse.append(dimension.table, numbered.rows)
    return max_id


@dataclass(frozen=True)
class _LoadLogger:
    """Records a load's status and problems in the warehouse audit tables and the application log."""

    warehouse: Warehouse
    load_name: str
    loaded_at: str

    def problems(self, batch: DataFrame) -> None:
        problems = batch.where("problem IS NOT NULL").select(
            "source_name", "arrival.seq", "problem"
        )
        self.warehouse.append(
            LOAD_PROBLEMS, problems.withColumn("loaded_at", lit(self.loaded_at))
        )
        problems_path = LOAD_PROBLEMS.path(self.warehouse.location)
        logger.warning(
            "Load '%s' could not use some files or records; see %s",
            self.load_name,
            problems_path,
        )

    def finished(self, counts: Sequence[SourceCounts]) -> None:
        for source_counts in counts:
            logger.info("Load '%s' finished: %s", self.load_name, source_counts)
        self._append(
            [
                {"status": "finished", **asdict(source_counts)}
                for source_counts in counts
            ]
        )

    def failed(self, error: Exception) -> None:
        logger.error(
            "Load '%s' into %s failed: %s",
            self.load_name,
            self.warehouse.location,
            error,
        )
        try:
            self._append(
                [{"status": "failed", "failure": f"{type(error).__name__}: {error}"}]
            )
        except Exception:
            logger.exception(
                "The failure could not be recorded in the warehouse either"
            )

    def _append(self, entries: Sequence[dict]) -> None:
        defaults = dict.fromkeys(LOAD_LOG.columns) | {
            "loaded_at": self.loaded_at,
            "load_name": self.load_name,
        }
        rows = self.warehouse.spark.createDataFrame(
            pa.Table.from_pylist([defaults | entry for entry in entries])
        )
        self.warehouse.append(LOAD_LOG, rows)


def _load(
    warehouse: Warehouse,
    extracts: Sequence[Extract],
    grain: Grain,
    workspace: Workspace,
    load_logger: _LoadLogger,
) -> tuple[DataFrame, LoadResult]:
    spark = warehouse.spark
    # Materialize the sources so they are decoded and parsed once. Later steps scan only the columns they need.
    batch, max_fact_id = run_concurrently(
        spark,
        lambda: workspace.materialize(_union_extracts(extracts), "lines"),
        lambda: _initialize_warehouse(warehouse, grain),
    )
    lines = batch.where(IS_VALID)
    new_orders, line_counts, *_ = run_concurrently(
        spark,
        lambda: _assign_fact_ids(warehouse, lines, grain, workspace, max_fact_id),
        lambda: _count_lines(batch, load_logger),
        *(
            partial(add_members, warehouse, dimension, lines, "arrival", workspace)
            for dimension in DIMENSIONS
        ),
    )
    inserted_counts, _ = run_concurrently(
        spark,
        lambda: dict(new_orders.rows.groupBy("arrival.source_no").count().collect()),
        lambda: _append_facts(warehouse, new_orders, load_logger.loaded_at),
    )
    counts = tuple(
        SourceCounts(
            extract.source,
            inserted=inserted_counts.get(source_no, 0),
            **line_counts.get(source_no, {}),
        )
        for source_no, extract in enumerate(extracts)
    )
    return batch, LoadResult(warehouse, counts, max_fact_id, load_logger.loaded_at)


def _initialize_warehouse(warehouse: Warehouse, grain: Grain) -> int:
    """Record a non-default fact grain, create any missing tables, and return the maximum fact id."""
    if grain is not Grain.ORDER:
        warehouse.allow_several_facts_per_order()
    warehouse.create_missing_tables()
    return warehouse.highest_id(FACT_SALES)


def _union_extracts(extracts: Sequence[Extract]) -> DataFrame:
    """Union all extracts, adding an ``arrival`` sort key that defines a total order across their lines."""
    extract_dfs = (
        extract.rows.selectExpr(
            f"struct({source_no} AS source_no, seq, row_no) AS arrival",
            "* EXCEPT (seq, row_no)",
        )
        for source_no, extract in enumerate(extracts)
    )
    return reduce(DataFrame.unionByName, extract_dfs)


def _count_lines(
    batch: DataFrame, load_logger: _LoadLogger
) -> dict[int, dict[str, int]]:
    """Count extracted, valid and error lines per source. Also count and log unusable files or records."""
    counts_expr = expr(
        f"""struct(count_if(problem IS NULL) AS extracted, count_if({IS_VALID}) AS valid,
                   count_if({IS_VALID} AND order_id IS NULL) AS errors, count(problem) AS unusable)"""
    )
    counts_by_source = dict(
        batch.groupBy("arrival.source_no").agg(counts_expr).collect()
    )
    if any(counts.unusable for counts in counts_by_source.values()):
        load_logger.problems(batch)
    return {
        source_no: counts.asDict() for source_no, counts in counts_by_source.items()
    }


def _assign_fact_ids(
    warehouse: Warehouse,
    lines: DataFrame,
    grain: Grain,
    workspace: Workspace,
    max_id: int,
) -> NumberedRows:
    projected_lines = lines.select(
        "arrival", "order_id", "source_name", *NATURAL_KEYS, *MEASURES
    )
    new_orders = get_lines_to_insert(
        projected_lines, warehouse.star(), "arrival", grain
    )
    return assign_sequential_ids(
        new_orders, ["arrival"], workspace, "new_orders", after=max_id
    )


def _append_facts(
    warehouse: Warehouse, new_orders: NumberedRows, loaded_at: str
) -> None:
    if not new_orders.row_count:
        return
    # Resolve keys against the persisted dimensions so a fact cannot reference a member that was not written.
    resolved = resolve_dimension_keys(
        new_orders.rows, warehouse.star(), unique_column="id"
    )
    order_id_expr = "if(unresolved IS NULL, order_id, raise_error(concat('No stored member for: ', unresolved)))"
    facts = resolved.withColumns(
        {"source_order_id": expr(order_id_expr), "created_at": lit(loaded_at)}
    )
    warehouse.append(FACT_SALES, facts)
