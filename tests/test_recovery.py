"""Tests that rerunning a load recovers from a crash during any write."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallyloom import storage
from tallyloom.operators.facts import denormalize_facts
from tallyloom.plans import loads, streams
from tallyloom.sources.warehouse import Warehouse
from tallyloom.tables import DIM_PRODUCT, FACT_SALES, ORDER_LINES, STAR_TABLES, Table
from tests.support import add_file, assert_same_rows, make_order_line


@pytest.fixture(scope="module")
def uploads_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("uploads")
    add_file(
        directory,
        ORDER_LINES,
        [make_order_line(n, f"A-{n}", product_name=f"Lamp {n}") for n in range(40)],
    )
    return str(directory)


@pytest.fixture(scope="module")
def unbroken(spark, uploads_dir) -> Warehouse:
    warehouse = Warehouse.trial(spark)
    loads.load_csv_uploads(spark, uploads_dir, warehouse_dir=warehouse.location)
    return warehouse


def kill_before_the_commit(monkeypatch, table: Table) -> None:
    """Simulate a crash before the job commit, leaving completed task output under `_temporary`."""
    original_write = DataFrameWriter.parquet

    def failing_write(writer, path: str, **options) -> None:
        if table.name not in path.rpartition("/")[2]:
            return original_write(writer, path, **options)
        original_write(writer, f"{path}/_temporary/0/task_20260101000000_0001_m_000000")
        raise OSError("killed")

    monkeypatch.setattr(DataFrameWriter, "parquet", failing_write)


def kill_among_the_moves(monkeypatch, table: Table) -> None:
    original_rename = storage._rename

    def failing_rename(spark, source: str, destination: str) -> None:
        if f"{table.name}.parquet/part-00003" in destination:
            raise OSError("killed")
        original_rename(spark, source, destination)

    monkeypatch.setattr(storage, "_rename", failing_rename)


@pytest.mark.parametrize("kill", [kill_before_the_commit, kill_among_the_moves])
@pytest.mark.parametrize(
    ("job", "table"),
    [
        pytest.param(loads.load_csv_uploads, FACT_SALES, id="facts"),
        pytest.param(loads.load_csv_uploads, DIM_PRODUCT, id="products"),
        pytest.param(streams.stream_ingest_orders, FACT_SALES, id="stream"),
    ],
)
def test_rerun_after_interrupted_write_has_no_missing_or_duplicate_rows(
    spark, uploads_dir, unbroken, configure, kill, job, table
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.files.maxPartitionBytes", "1m")
    warehouse = Warehouse.trial(spark)
    warehouse.create_missing_tables()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="killed"
    ):
        kill(patch, table)
        # Disable cleanup, since a killed process would not remove its temporary directories.
        patch.setattr(storage.UniqueDirectory, "remove", lambda directory: None)
        job(spark, uploads_dir, warehouse_dir=warehouse.location)
    assert (0 < warehouse.read(table).count() < 40) == (kill is kill_among_the_moves)

    job(spark, uploads_dir, warehouse_dir=warehouse.location)
    assert_same_rows(
        *(
            denormalize_facts(star.facts, star)
            for star in (warehouse.star(), unbroken.star())
        )
    )
    for star_table in STAR_TABLES:
        ids, expected_ids = (
            [row.id for row in wh.read(star_table).collect()]
            for wh in (warehouse, unbroken)
        )
        assert len(ids) == len(set(ids)) == len(expected_ids)
        # Rows in files moved before the crash keep their IDs, so the remaining rows may get higher ones.
        assert set(ids) == set(expected_ids) or kill is kill_among_the_moves
