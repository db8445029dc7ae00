"""Selection of order lines to load into the fact table, and queries over existing facts."""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, lit

from tallyloom.functions.text import strip_whitespace
from tallyloom.functions.times import format_timestamp
from tallyloom.operators.cleaning import (
    MEASURES,
    order_key,
    cast_lines,
    filter_valid_lines,
)
from tallyloom.operators.dimensions import CUSTOMER, DATE, PRODUCT, REGION
from tallyloom.operators.lookup import Lookup, join_lookups
from tallyloom.operators.ordering import first_per_key, first_per_new_key
from tallyloom.tables import Star


class Grain(Enum):
    """The fact table grain, defined by the order line fields that identify a fact.

    At ``ORDER`` grain only an order's first line is stored, and revenue from its other lines is excluded.
    """

    ORDER = ("order_id",)
    ORDER_PRODUCT = ("order_id", "product_name")


def get_first_line_per_order(
    lines: DataFrame, order_by: str, **aggregates: Column
) -> DataFrame:
    """Deduplicate valid ``lines`` to the first line per order. Lines without an order id are dropped."""
    value_columns = lines.drop(order_by, "order_id").columns
    return first_per_key(
        lines.where("order_id IS NOT NULL"),
        ["order_id"],
        order_by,
        value_columns,
        **aggregates
    )


def get_existing_fact_keys(star: Star, grain: Grain = Grain.ORDER) -> DataFrame:
    """Return the keys of existing facts, named and trimmed to match cleaned lines. May contain duplicates."""
    facts = star.facts.select(
        "id", "product_id", strip_whitespace("source_order_id").alias("order_id")
    )
    if grain is Grain.ORDER_PRODUCT:
        facts = join_lookups(
            facts,
            PRODUCT.attributes(star, "product_name"),
            how="left",
            unique_column="id",
        )
    return facts.select(*grain.value)


def get_unloaded_lines(
    raw_lines: DataFrame, star: Star, unique_column: str
) -> DataFrame:
    """Return all valid, typed lines for orders that have not been loaded yet."""
    # Parse the other columns after the join so that hot key detection reads only the order ids.
    keyed_lines = raw_lines.withColumn("order_key", order_key()).where(
        "order_key IS NOT NULL"
    )
    existing_orders = Lookup(
        get_existing_fact_keys(star).toDF("order_key").distinct(), ["order_key"]
    )
    new_lines = join_lookups(
        keyed_lines, existing_orders, how="left_anti", unique_column=unique_column
    )
    return filter_valid_lines(cast_lines(new_lines.drop("order_key")))


def get_lines_to_insert(
    lines: DataFrame, star: Star, order_by: str, grain: Grain = Grain.ORDER
) -> DataFrame:
    """Return the first of the valid ``lines`` for each key that is not yet in the fact table."""
    value_columns = lines.drop(order_by, *grain.value).columns
    existing_keys = get_existing_fact_keys(star, grain)
    keyed_lines = lines.where("order_id IS NOT NULL")
    return first_per_new_key(
        keyed_lines,
        existing_keys,
        order_by,
        value_columns,
        null_matches=grain is not Grain.ORDER,
    )


def denormalize_facts(facts: DataFrame, star: Star) -> DataFrame:
    """Join facts to their dimensions, replacing foreign keys with descriptive attributes."""
    attributes = (
        (DATE, ("cal_date",)),
        (PRODUCT, ("product_name", "category", "brand")),
        (CUSTOMER, ("customer_name",)),
        (REGION, ("city", "country", "region_name")),
    )
    lookups = [
        dimension.attributes(star, *columns) for dimension, columns in attributes
    ]
    attribute_columns = [column for _, columns in attributes for column in columns]
    denormalized = join_lookups(facts, *lookups, how="left", unique_column="id")
    return denormalized.select(
        "source_order_id", *attribute_columns, *MEASURES, "source_name"
    )


def data_version(facts: DataFrame) -> DataFrame:
    """Return a single row whose ``version_text`` changes whenever facts are added."""
    version_text = concat_ws(
        "_", "fact_count", coalesce(format_timestamp("last_created_at"), lit("None"))
    )
    totals = facts.agg(
        count("*").alias("fact_count"), F.max("created_at").alias("last_created_at")
    )
    return totals.withColumn("version_text", version_text)
