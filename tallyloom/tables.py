"""Names and schemas of the tables that the jobs read and write.

Each table is stored as Parquet at ``<folder>/<name>.parquet``, which may be a file or a directory.
Timestamps are stored in UTC without a time zone, so results do not depend on the session time zone.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,4)"

# Maximum length of text columns when the warehouse is stored in a relational database.
MAX_TEXT_LENGTH = 200


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name and an ordered mapping of column names to SQL types."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def columns_of_type(self, sql_type: str) -> list[str]:
        return [column for column in self.types if self.types[column] == sql_type]

    def path(self, folder: str) -> str:
        return f"{str(folder).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(folder))

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.range(0).selectExpr(
            *(
                f"cast(NULL AS {sql_type}) AS {name}"
                for name, sql_type in self.types.items()
            )
        )


# Landing tables for raw extracts.

ORDER_LINES = Table(
    "order_lines",
    {
        "row_seq": "bigint",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "order_id": "string",
        "order_date": "string",
        "product_name": "string",
        "category": "string",
        "subcategory": "string",
        "customer_name": "string",
        "city": "string",
        "country": "string",
        "region_name": "string",
        "segment": "string",
        "quantity": "string",
        "sales_amount": "string",
        "discount": "string",
        "profit": "string",
        "email": "string",
    },
)
BUCKET_OBJECTS = Table(
    "bucket_objects",
    {
        "object_seq": "bigint",
        "bucket_name": "string",
        "file_key": "string",
        "modified_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
)
SHEET_RECORDS = Table(
    "sheet_records",
    {
        "record_seq": "bigint",
        "spreadsheet_id": "string",
        "sheet_name": "string",
        "fetched_at": "timestamp_ntz",
        "record_json": "string",
    },
)

# Star schema tables.

DIM_DATE = Table(
    "dim_date",
    {
        "id": "bigint",
        "cal_date": "date",
        "cal_year": "int",
        "cal_month": "int",
        "cal_quarter": "int",
        "cal_week": "int",
    },
)
DIM_PRODUCT = Table(
    "dim_product",
    {
        "id": "bigint",
        "product_name": "string",
        "category": "string",
        "subcategory": "string",
        "brand": "string",
    },
)
DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "id": "bigint",
        "customer_name": "string",
        "email": "string",
        "city": "string",
        "country": "string",
        "segment": "string",
    },
)
DIM_REGION = Table(
    "dim_region",
    {"id": "bigint", "city": "string", "country": "string", "region_name": "string"},
)
FACT_SALES = Table(
    "fact_sales",
    {
        "id": "bigint",
        "source_order_id": "string",
        "date_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "region_id": "bigint",
        "quantity": "int",
        "unit_price": "double",
        "revenue": MONEY,
        "discount": "double",
        "profit": MONEY,
        "source_name": "string",
        "created_at": "timestamp_ntz",
    },
)

DIMENSION_TABLES = (DIM_DATE, DIM_PRODUCT, DIM_CUSTOMER, DIM_REGION)
# Listed in write order: dimension rows must be written before the facts that reference them.
STAR_TABLES = (*DIMENSION_TABLES, FACT_SALES)

# Aggregate fact table, maintained by incremental merges.

SEGMENT_TOTALS = Table(
    "segment_totals",
    {
        "cal_date": "date",
        "region_name": "string",
        "category": "string",
        "daily_revenue": MONEY_TOTAL,
        "daily_quantity": "bigint",
        "nr_orders": "bigint",
        "row_state": "string",
    },
)

# Load audit tables.

LOAD_LOG = Table(
    "load_log",
    {
        "loaded_at": "timestamp_ntz",
        "load_name": "string",
        "status": "string",
        "source": "string",
        "extracted": "bigint",
        "valid": "bigint",
        "inserted": "bigint",
        "skipped": "bigint",
        "errors": "bigint",
        "unusable": "bigint",
        "failure": "string",
    },
)
LOAD_PROBLEMS = Table(
    "load_problems",
    {
        "loaded_at": "timestamp_ntz",
        "source_name": "string",
        "seq": "bigint",
        "problem": "string",
    },
)
LOAD_FILES = Table(
    "load_files",
    {
        "loaded_at": "timestamp_ntz",
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "file_length": "bigint",
        "status": "string",
        "extracted": "bigint",
        "valid": "bigint",
        "inserted": "bigint",
        "skipped": "bigint",
        "errors": "bigint",
        "inserted_revenue": MONEY_TOTAL,
    },
)

# User-defined report parameters.

REPORT_SELECTIONS = Table(
    "report_selections",
    {
        "selection_id": "bigint",
        "region_names": "array<string>",
        "cal_years": "array<int>",
        "categories": "array<string>",
    },
)
FORECAST_REQUESTS = Table(
    "forecast_requests",
    {
        "request_id": "bigint",
        "metric_name": "string",
        "region_name": "string",
        "category": "string",
        "forecast_days": "int",
    },
)


class Star:
    """A snapshot of the star schema. Each table is opened on first access and does not reflect later writes.

    ``one_fact_per_order`` means order ids are known to be unique, so the fact row count equals the order count.
    """

    def __init__(
        self, read_table: Callable[[Table], DataFrame], one_fact_per_order: bool = False
    ):
        self._read = cache(read_table)
        self.one_fact_per_order = one_fact_per_order

    def where(self, condition: Column | str) -> "Star":
        """Return a star with the facts filtered by ``condition`` and the dimensions unchanged."""
        filtered_df = self.facts.where(condition)
        return Star(
            lambda table: filtered_df if table is FACT_SALES else self[table],
            self.one_fact_per_order,
        )

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    @property
    def facts(self) -> DataFrame:
        return self[FACT_SALES]
