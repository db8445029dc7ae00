"""Definitions shared by all sources: header-to-field mappings and the extract schema passed to a load."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self, TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyloom.functions.parsing import parse_double
from tallyloom.operators.cleaning import LINE_FIELDS, PLACEHOLDER_EMAIL, cast_lines


class IncompleteExtract(ValueError):
    """Raised when a source is missing a required order line column."""


@dataclass(frozen=True)
class Field:
    """An order line field, with its accepted headers and the default value used when none is present."""

    name: str
    headers: tuple[str, ...]
    required: bool = True
    default: str | None = None


# Headers must match exactly, including case and whitespace. If several match one field, the leftmost is used.
FIELDS = (
    Field("order_id", ("Order ID", "order_id")),
    Field("order_date", ("Order Date", "order_date")),
    Field("product_name", ("Product Name", "product_name")),
    Field("category", ("Category", "category")),
    Field("subcategory", ("Sub-Category", "subcategory")),
    Field("customer_name", ("Customer Name", "customer_name")),
    Field("city", ("City", "city")),
    Field("country", ("Country", "country")),
    Field("region_name", ("Region", "region")),
    Field("segment", ("Segment", "segment")),
    Field("quantity", ("Quantity", "quantity")),
    Field("revenue", ("Sales", "revenue"), required=False, default="0"),
    Field("discount", ("Discount", "discount"), required=False, default="0"),
    Field("profit", ("Profit", "profit"), required=False, default="0"),
    Field("unit_price", ("unit_price",), required=False),
    Field("email", ("email",), required=False, default=PLACEHOLDER_EMAIL),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)


class LayoutSettings(TypedDict, total=False):
    """``Layout`` keyword arguments accepted by the jobs."""

    headers: Mapping[str, str]
    date_formats: Sequence[str]


class Layout:
    """Source-specific overrides for the default column names and date formats.

    ``headers`` maps a field to a custom header, e.g. ``{"revenue": "Net"}``. ``date_formats`` go to ``parse_date``.
    """

    def __init__(
        self,
        headers: Mapping[str, str] | None = None,
        date_formats: Sequence[str] | None = None,
    ):
        overrides = dict(headers or {})
        if unknown := set(overrides) - set(FIELD_NAMES):
            raise ValueError(
                f"Unknown fields {', '.join(sorted(unknown))}; choose from {', '.join(FIELD_NAMES)}"
            )

        def resolve_headers(field: Field) -> tuple[str, ...]:
            if field.name in overrides:
                return (overrides[field.name],)
            return tuple(
                header for header in field.headers if header not in overrides.values()
            )

        self.fields = tuple(
            replace(field, headers=resolve_headers(field)) for field in FIELDS
        )
        self.date_formats = date_formats


DEFAULT_LAYOUT = Layout()


def field_positions(
    header: Sequence[str | None], fields: Sequence[Field] = FIELDS
) -> list[int | None]:
    """Return each field's zero-based column index in ``header``, or None if it has no matching column."""
    return [
        next(
            (i for i, col_name in enumerate(header) if col_name in field.headers), None
        )
        for field in fields
    ]


def require_field_positions(
    header: Sequence[str | None], fields: Sequence[Field], origin: str
) -> list[int | None]:
    """Return ``field_positions``, raising ``IncompleteExtract`` if a required field is missing."""
    positions = field_positions(header, fields)
    missing = [
        field
        for field, position in zip(fields, positions)
        if position is None and field.required
    ]
    if missing:
        names = ", ".join(next(iter(field.headers), field.name) for field in missing)
        raise IncompleteExtract(f"{origin} lacks the required columns: {names}")
    return positions


def has_field_sql(name: str, fields: Sequence[Field] = FIELDS) -> str:
    """Return a SQL predicate for whether the field is mapped in the ``positions`` column (see ``field_positions``)."""
    return f"get(positions, {[field.name for field in fields].index(name)}) IS NOT NULL"


def missing_fields() -> Column:
    """Return the required fields missing from ``positions`` as a sorted, comma-separated string, or null if none."""
    required_names = sorted(field.name for field in FIELDS if field.required)
    missing_sql = ", ".join(
        f"if({has_field_sql(name)}, NULL, '{name}')" for name in required_names
    )
    return F.expr(
        f"if(positions IS NULL, NULL, nullif(concat_ws(',', {missing_sql}), ''))"
    )


def field_value_exprs(fields: Sequence[Field] = FIELDS) -> list[str]:
    """Return SQL expressions that select each field from the ``cells`` array, or null if the array is null.

    Defaults apply only to missing columns, never to empty cells.
    """
    exprs = []
    for i, field in enumerate(fields):
        expr = f"get(cells, get(positions, {i}))"
        if field.default is not None:
            expr = f"if(cells IS NULL OR {has_field_sql(field.name, fields)}, {expr}, '{field.default}')"
        exprs.append(f"{expr} AS {field.name}")
    return exprs


@dataclass(frozen=True)
class Extract:
    """The data extracted from one source for a load.

    ``rows`` holds the typed ``LINE_FIELDS`` of every line, valid or not, with its ``source_name`` and
    its position in the source, ``(seq, row_no)``. An entirely unusable file or record becomes one row
    with a ``problem`` and no values, so the source is decoded only once.
    """

    source: str
    rows: DataFrame

    @classmethod
    def of(
        cls,
        source: str,
        typed_df: DataFrame,
        *,
        source_name: str,
        seq: str,
        row_no: str = "0",
        problem: str = "NULL",
    ) -> Self:
        """Build an extract from typed order lines. The keyword arguments are SQL expressions over ``typed_df``."""
        rows_df = typed_df.selectExpr(
            f"{seq} AS seq",
            f"{row_no} AS row_no",
            f"{source_name} AS source_name",
            f"string({problem}) AS problem",
            *LINE_FIELDS,
        )
        return cls(source, rows_df)

    @classmethod
    def from_table(
        cls,
        source: str,
        df: DataFrame,
        order_column: str,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> Self:
        """Build an extract from any DataFrame of order lines whose column names match the headers in ``layout``.

        ``order_column`` must hold unique integers that define the line order. ``source`` labels the facts.
        """
        header = df.columns
        positions = dict(
            zip(FIELD_NAMES, require_field_positions(header, layout.fields, source))
        )

        def to_string_col(field: Field) -> Column:
            value = (
                lit(field.default)
                if positions[field.name] is None
                else col(f"cell_{positions[field.name]}")
            )
            return value.cast("string").alias(field.name)

        cells_df = df.toDF(*(f"cell_{i}" for i in range(len(header))))
        seq = col(f"cell_{header.index(order_column)}").cast("bigint")
        raw_df = cells_df.select(
            seq.alias("seq"),
            lit(source).alias("label"),
            *map(to_string_col, layout.fields),
        )
        unit_price = (
            None if positions["unit_price"] is None else parse_double("unit_price")
        )
        return cls.of(
            source,
            cast_lines(raw_df, unit_price, layout.date_formats),
            source_name="label",
            seq="seq",
        )
