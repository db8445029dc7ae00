"""Approximate distinct counts and quartiles, computed by shuffling fixed-size sketches instead of raw values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from tallyloom.functions.money import count_sum
from tallyloom.operators.dimensions import PRODUCT
from tallyloom.operators.lookup import Lookup, join_lookups
from tallyloom.operators.sales import enrich_sales
from tallyloom.operators.series import SEGMENT, explode_slices
from tallyloom.storage import Workspace
from tallyloom.tables import MONEY, MONEY_TOTAL, Star

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BUCKET_BITS = 14
# The relative rank error of an approximate quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 10_000
IQR_MULTIPLIER = 3

# Below this, an amount with four decimal places has at most 15 digits and round-trips through a double exactly.
_MAX_EXACT_DOUBLE_AMOUNT = 1e11


def estimate_upload_cardinalities(order_lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct raw orders, products and customers per file.

    An extra row with a null ``file_name`` holds the totals across all files.
    """
    hll_columns = {
        "approx_orders": "order_id",
        "approx_products": "product_name",
        "approx_customers": "customer_name",
    }
    sketches = order_lines.groupBy("file_name").agg(
        count("*").alias("line_count"), *_hll_sketch_aggs(hll_columns)
    )
    per_file = sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in hll_columns}
    )
    overall = sketches.agg(
        count_sum("line_count").alias("line_count"), *_hll_estimate_aggs(hll_columns)
    )
    return per_file.unionByName(overall, allowMissingColumns=True)


def estimate_assortment_cardinalities(star: Star) -> DataFrame:
    """Count orders and estimate distinct products and brands sold for each region and category slice."""
    hll_columns = {"approx_products": "product_name", "approx_brands": "brand"}
    sales = enrich_sales(star, product_columns=("category", *hll_columns.values()))
    sketches = sales.groupBy(*SEGMENT).agg(
        count("*").alias("orders"), *_hll_sketch_aggs(hll_columns)
    )
    return (
        explode_slices(sketches)
        .groupBy(*SEGMENT)
        .agg(count_sum("orders").alias("orders"), *_hll_estimate_aggs(hll_columns))
    )


def category_revenues(star: Star) -> DataFrame:
    """Return each fact's product category and revenue, excluding rows where either is null."""
    facts_with_revenue = star.facts.where("revenue IS NOT NULL")
    joined = join_lookups(
        facts_with_revenue,
        PRODUCT.attributes(star, "category"),
        how="inner",
        unique_column="id",
    )
    return joined.where("category IS NOT NULL").select("id", "category", "revenue")


def compute_outlier_bounds(revenues: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute approximate quartiles, IQR fences and an exact outlier count per category of ``category_revenues``.

    The quartiles are materialized before use because the sketch is non-deterministic.
    """
    quartiles = percentile_approx(
        col("revenue").cast("double"), [0.25, 0.75], QUARTILE_ACCURACY
    )
    estimates = revenues.groupBy("category").agg(
        count("*").alias("orders"), quartiles[0].alias("q1"), quartiles[1].alias("q3")
    )
    fences = _snap_to_observed_revenues(
        workspace.materialize(estimates, "estimates"), revenues, workspace
    ).selectExpr(
        "*",
        f"cast(q1 - {IQR_MULTIPLIER} * (q3 - q1) AS {MONEY_TOTAL}) AS lower_fence",
        f"cast(q3 + {IQR_MULTIPLIER} * (q3 - q1) AS {MONEY_TOTAL}) AS upper_fence",
    )
    bounds = Lookup(
        fences.select("category", "lower_fence", "upper_fence"), ["category"]
    )
    outlier_counts = (
        join_lookups(revenues, bounds, how="inner", unique_column="id")
        .where("revenue NOT BETWEEN lower_fence AND upper_fence")
        .groupBy("category")
        .agg(count("*").alias("outliers"))
    )
    return fences.join(outlier_counts, "category", "left").fillna(0, "outliers")


def _snap_to_observed_revenues(
    estimates: DataFrame, revenues: DataFrame, workspace: Workspace
) -> DataFrame:
    """Convert quartile estimates from doubles back to observed decimal revenues.

    An extra pass over ``revenues`` is needed only when a quartile is too large to cast back exactly.
    """
    quartiles = ("q1", "q3")
    if estimates.where(
        f"greatest(abs(q1), abs(q3)) >= {_MAX_EXACT_DOUBLE_AMOUNT}"
    ).isEmpty():
        return estimates.withColumns(
            {name: col(name).cast(MONEY) for name in quartiles}
        )
    candidates = join_lookups(
        revenues, Lookup(estimates, ["category"]), how="inner", unique_column="id"
    )
    observed = (
        expr(f"min(revenue) FILTER (WHERE double(revenue) = {name}) AS {name}")
        for name in quartiles
    )
    return workspace.materialize(
        candidates.groupBy("category", "orders").agg(*observed), "quartiles"
    )


def _hll_sketch_aggs(hll_columns: Mapping[str, str]) -> list[Column]:
    # Hash the values first because hll_sketch_agg ignores empty strings.
    return [
        hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), HLL_BUCKET_BITS
        ).alias(name)
        for name, column in hll_columns.items()
    ]


def _hll_estimate_aggs(hll_columns: Mapping[str, str]) -> list[Column]:
    return [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hll_columns
    ]
