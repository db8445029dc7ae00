"""Update report tables incrementally from the fact table, reading each fact once.

There is no watermark because orders can arrive arbitrarily late, so no aggregate is ever final.
Dimensions are joined per micro-batch rather than in a stream-static join. The static side's files are listed
only at startup, so that join would drop facts that reference dimension rows added by later loads.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.products import aggregate_by_product, with_attributes
from tallyloom.operators.sales import (
    aggregate_sales,
    to_daily_trend,
    compute_kpis,
    compute_totals,
)
from tallyloom.sources.snapshots import SnapshotTable
from tallyloom.sources.warehouse import Warehouse
from tallyloom.storage import Workspace
from tallyloom.streaming.batches import for_each_batch
from tallyloom.tables import DIM_PRODUCT, MONEY_TOTAL

# Spark cannot push column pruning from a micro-batch down to the streaming scan, so select columns up front.
SALE_COLUMNS = (
    "id",
    "date_id",
    "region_id",
    "product_id",
    "quantity",
    "revenue",
    "profit",
)

_YEARLY_KPIS_SCHEMA = (
    f"cal_year int, total_orders bigint, total_revenue {MONEY_TOTAL}, total_profit {MONEY_TOTAL}, "
    "profit_margin double, avg_order_value double, last_created_at timestamp_ntz"
)
_DAILY_TREND_SCHEMA = (
    f"cal_date date, revenue {MONEY_TOTAL}, profit {MONEY_TOTAL}, nr_orders bigint"
)


class LiveTable(NamedTuple):
    """A result table and the streaming query that updates it."""

    table: SnapshotTable
    query: StreamingQuery

    def final_rows(self) -> DataFrame:
        """Wait for the query to terminate, then read the table. Raises if the query failed."""
        self.query.awaitTermination()
        return self.table.read()


def start_live_table(
    table: SnapshotTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> LiveTable:
    """Start the query that updates ``table``. The checkpoint is stored in the table directory to keep them in sync."""
    checkpoint_dir = f"{table.location}/_progress"
    return LiveTable(
        table,
        for_each_batch(
            stream_df,
            process_batch,
            checkpoint_dir,
            output_mode=output_mode,
            interval=interval,
        ),
    )


def yearly_kpis(
    facts: DataFrame, warehouse: Warehouse, location: str, interval: str | None = None
) -> LiveTable:
    """Maintain the KPIs and the latest fact load timestamp for each year."""
    table = SnapshotTable(warehouse.spark, location, _YEARLY_KPIS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read().withColumnsRenamed(
            {
                "total_orders": "orders",
                "total_revenue": "revenue",
                "total_profit": "profit",
                "last_created_at": "created_at",
            }
        )
        incoming_df = compute_totals(
            warehouse.star_of(batch_df), "cal_year", latest=["created_at"]
        )
        merged_df = aggregate_sales(
            existing_df.unionByName(incoming_df, allowMissingColumns=True),
            "cal_year",
            latest=["created_at"],
        )
        kpis_df = compute_kpis(
            merged_df.withColumnRenamed("created_at", "last_created_at"),
            "cal_year",
            "last_created_at",
        )
        table.publish(kpis_df, version=batch_id)

    return start_live_table(
        table, facts.select(*SALE_COLUMNS, "created_at"), process_batch, interval
    )


def daily_trend(
    facts: DataFrame, warehouse: Warehouse, location: str, interval: str | None = None
) -> LiveTable:
    """Maintain revenue, profit and order count by order date. Late-arriving orders update their original date."""
    table = SnapshotTable(warehouse.spark, location, _DAILY_TREND_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read().withColumnRenamed("nr_orders", "orders")
        incoming_df = compute_totals(warehouse.star_of(batch_df), "cal_date")
        merged_df = aggregate_sales(
            existing_df.unionByName(incoming_df, allowMissingColumns=True), "cal_date"
        )
        table.publish(to_daily_trend(merged_df), version=batch_id)

    return start_live_table(table, facts.select(*SALE_COLUMNS), process_batch, interval)


def product_totals(
    facts: DataFrame, warehouse: Warehouse, location: str, interval: str | None = None
) -> LiveTable:
    """Maintain lifetime totals per product. The sums need no join, so they are kept in the streaming state store."""
    running_totals_df = aggregate_by_product(facts)
    schema = with_attributes(running_totals_df, warehouse.read(DIM_PRODUCT)).schema
    table = SnapshotTable(warehouse.spark, location, schema, keys=["id"])

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize first: the upsert may read the batch twice, but the state must be updated exactly once.
        with Workspace(warehouse.spark, "changes") as workspace:
            updates_df = workspace.materialize(batch_df, "sums")
            table.upsert(with_attributes(updates_df, warehouse.read(DIM_PRODUCT)))

    return start_live_table(
        table, running_totals_df, process_batch, interval, output_mode="update"
    )
