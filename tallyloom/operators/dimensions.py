"""The four dimensions: extracting members from order lines and resolving their surrogate keys.

Dimensions are insert-only (SCD Type 0): attributes come from the first line that references a member and
are never updated. Natural keys are compared with exact, null-safe equality.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, month, quarter, weekofyear, year

from tallyloom.functions.text import extract_brand
from tallyloom.operators.lookup import Lookup, join_lookups
from tallyloom.operators.ordering import first_per_new_key
from tallyloom.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    Star,
    Table,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its mapping from order lines.

    ``key`` maps each natural key column to its source field in the order lines. ``copied`` attributes come
    from the member's first line, and ``derived`` attributes are computed from its key.
    """

    name: str
    table: Table
    key: dict[str, str]
    copied: tuple[str, ...] = ()
    derived: Callable[[], dict[str, Column]] = dict

    @property
    def id_column(self) -> str:
        """The fact table's foreign key column for this dimension."""
        return f"{self.name}_id"

    @property
    def line_key(self) -> list[str]:
        return list(self.key.values())

    def attributes(self, star: Star, *columns: str) -> Lookup:
        """Return a lookup from a fact's foreign key to the given dimension columns."""
        return Lookup(
            star[self.table].selectExpr(f"id AS {self.id_column}", *columns),
            [self.id_column],
        )

    def ids(self, star: Star) -> Lookup:
        """Return a lookup from natural key to surrogate key. Duplicate natural keys resolve to the highest id."""
        members = star[self.table].withColumnsRenamed(self.key)
        ids = members.groupBy(*self.line_key).agg(F.max("id").alias(self.id_column))
        return Lookup(ids, self.line_key, null_matches=True)


def _calendar_attributes() -> dict[str, Column]:
    return {
        "cal_year": year("cal_date"),
        "cal_month": month("cal_date"),
        "cal_quarter": quarter("cal_date"),
        "cal_week": weekofyear("cal_date"),
    }


def _brand_attribute() -> dict[str, Column]:
    return {"brand": extract_brand("product_name")}


DATE = Dimension(
    "date", DIM_DATE, {"cal_date": "order_date"}, derived=_calendar_attributes
)
PRODUCT = Dimension(
    "product",
    DIM_PRODUCT,
    {"product_name": "product_name"},
    ("category", "subcategory"),
    _brand_attribute,
)
CUSTOMER = Dimension(
    "customer",
    DIM_CUSTOMER,
    {"customer_name": "customer_name"},
    ("email", "city", "country", "segment"),
)
REGION = Dimension(
    "region", DIM_REGION, {"city": "city", "country": "country"}, ("region_name",)
)
DIMENSIONS = (DATE, PRODUCT, CUSTOMER, REGION)

# Columns that reference the dimensions: natural keys in order lines, foreign keys in the fact table.
NATURAL_KEYS = tuple(field for dimension in DIMENSIONS for field in dimension.line_key)
DIMENSION_ID_COLUMNS = tuple(dimension.id_column for dimension in DIMENSIONS)


def find_new_members(
    dimension: Dimension, lines: DataFrame, existing_members: DataFrame, order_by: str
) -> DataFrame:
    """Return members in ``lines`` but not in ``existing_members``, each with its first line's ``order_by`` value."""
    existing_keys = existing_members.select(*dimension.key).toDF(*dimension.line_key)
    first_lines = first_per_new_key(
        lines, existing_keys, order_by, dimension.copied, null_matches=True
    )
    members = first_lines.withColumnsRenamed(
        {field: column for column, field in dimension.key.items()}
    )
    return members.withColumns(dimension.derived())


def resolve_dimension_keys(
    orders: DataFrame, star: Star, unique_column: str
) -> DataFrame:
    """Add the four surrogate keys to each order, plus an ``unresolved`` column listing unmatched dimensions.

    ``unresolved`` is null when every key resolves and the order can be loaded.
    """
    lookups = [dimension.ids(star) for dimension in DIMENSIONS]
    unresolved_exprs = ", ".join(
        f"if({dimension.id_column} IS NULL, '{dimension.name}', NULL)"
        for dimension in DIMENSIONS
    )
    resolved = join_lookups(orders, *lookups, how="left", unique_column=unique_column)
    return resolved.withColumn(
        "unresolved", expr(f"nullif(concat_ws(',', {unresolved_exprs}), '')")
    )
