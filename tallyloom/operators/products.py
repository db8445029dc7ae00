"""Product report aggregations. All results derive from ``product_totals``, which covers all years."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    isnotnull,
    substring,
    when,
)

from tallyloom.functions.money import count_sum, money_sum, percent, rounded_percent
from tallyloom.functions.text import MISSING_NAME_BRAND
from tallyloom.operators.ordering import get_top_n, with_rank

TOP_BRANDS = 15
TOP_PRODUCTS = 10
DISPLAY_NAME_LENGTH = 35

_ATTRIBUTES = ("product_name", "category", "subcategory", "brand")


def aggregate_by_product(facts: DataFrame) -> DataFrame:
    """Aggregate batch or streaming facts into lifetime totals per product ``id``. A sum of only nulls is null."""
    return facts.groupBy(col("product_id").alias("id")).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("profit").alias("total_profit"),
        count("*").alias("nr_tranzactii"),
    )


def with_attributes(totals: DataFrame, products: DataFrame) -> DataFrame:
    return products.join(totals, "id")


def product_totals(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return totals for each product with sales. Aggregates first, so the join has one row per product."""
    return with_attributes(aggregate_by_product(facts), products)


def product_kpis(totals: DataFrame) -> DataFrame:
    """Return a single row of product KPIs. The average margin is not weighted by sales."""
    revenue = money_sum("total_revenue")
    mean_margin = avg(percent("total_profit", "total_revenue"))
    return totals.agg(
        count_distinct("product_name").alias("total_products"),
        count_distinct("brand").alias("total_brands"),
        count_distinct("category").alias("total_categories"),
        revenue.alias("total_revenue"),
        money_sum("total_profit").alias("total_profit"),
        when(revenue > 0, mean_margin).otherwise(0.0).alias("avg_profit_margin"),
    )


def category_summary(totals: DataFrame) -> DataFrame:
    categories = _aggregate_by_attribute(totals, "category").withColumn(
        "revenue_share", percent("revenue", "sum(revenue) OVER ()")
    )
    return with_rank(categories, desc("revenue"), "category")


def top_brands(
    totals: DataFrame,
    limit: int = TOP_BRANDS,
    excluded_brands: Sequence[str] = (MISSING_NAME_BRAND,),
) -> DataFrame:
    brands = _aggregate_by_attribute(
        totals.where(~col("brand").isin(list(excluded_brands))), "brand"
    )
    return get_top_n(brands, limit, desc("revenue"), "brand").select(
        "rank_no", *brands.columns
    )


def top_products(totals: DataFrame, limit: int = TOP_PRODUCTS) -> DataFrame:
    order_by = (desc("total_revenue"), asc_nulls_last("product_name"), "id")
    return get_top_n(
        totals.where("total_revenue IS NOT NULL"), limit, *order_by
    ).select(
        "rank_no",
        *_ATTRIBUTES,
        substring("product_name", 1, DISPLAY_NAME_LENGTH).alias("display_name"),
        "total_revenue",
        "total_profit",
        "total_quantity",
        "nr_tranzactii",
        rounded_percent("total_profit", "total_revenue").alias("profit_margin"),
    )


def loss_making_products(totals: DataFrame, limit: int = TOP_PRODUCTS) -> DataFrame:
    order_by = (
        "total_profit",
        desc_nulls_last("total_revenue"),
        asc_nulls_last("product_name"),
        "id",
    )
    margin = percent("total_profit", "total_revenue").alias("profit_margin")
    largest_losses = get_top_n(totals.where("total_profit < 0"), limit, *order_by)
    return largest_losses.select(
        "rank_no", *_ATTRIBUTES, "total_revenue", "total_profit", margin
    )


def build_product_analysis(totals: DataFrame) -> DataFrame:
    """Union the five product report sections into one table. Scans ``totals`` once per section."""
    group_columns = ("rank_no", "revenue", "profit", "nr_produse", "profit_margin")
    amount_columns = ("total_revenue AS revenue", "total_profit AS profit")
    product_columns = (
        "rank_no",
        "product_name AS label",
        *amount_columns,
        "profit_margin",
    )
    sections = [
        product_kpis(totals).selectExpr(
            "'total' AS section",
            "1 AS rank_no",
            "'ALL' AS label",
            *amount_columns,
            "total_products AS nr_produse",
            "avg_profit_margin AS profit_margin",
            "total_brands",
            "total_categories",
        ),
        category_summary(totals).selectExpr(
            "'category' AS section", "category AS label", *group_columns
        ),
        top_brands(totals).selectExpr(
            "'brand' AS section", "brand AS label", *group_columns
        ),
        top_products(totals).selectExpr("'top_product' AS section", *product_columns),
        loss_making_products(totals).selectExpr(
            "'loss_product' AS section", *product_columns
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)


def _aggregate_by_attribute(totals: DataFrame, attribute: str) -> DataFrame:
    """Aggregate product totals by non-null ``attribute``. Products with the same name are counted once."""
    return (
        totals.where(isnotnull(attribute))
        .groupBy(attribute)
        .agg(
            money_sum("total_revenue").alias("revenue"),
            money_sum("total_profit").alias("profit"),
            count_sum("total_quantity").alias("quantity"),
            count_distinct("product_name").alias("nr_produse"),
        )
        .withColumn("profit_margin", rounded_percent("profit", "revenue"))
    )
