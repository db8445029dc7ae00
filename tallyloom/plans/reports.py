"""Sales and product reports for the warehouse at ``warehouse_dir``. Reports cover all years unless noted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import products, sales, sketches
from tallyloom.sources.warehouse import read_star
from tallyloom.storage import Workspace
from tallyloom.tables import DIM_PRODUCT, REPORT_SELECTIONS


def sales_overview_report(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    regions: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate sales overall and by day, region, category and profit status. Defaults to the latest year."""
    return sales.build_overview(
        read_star(spark, warehouse_dir), sales.SalesFilter(regions, years, categories)
    )


def executive_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return total revenue and profit as amounts and as formatted currency strings."""
    return sales.executive_totals(read_star(spark, warehouse_dir))


def sales_detail(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each order with its date, region, category and profit status."""
    return sales.sales_detail(read_star(spark, warehouse_dir))


def sales_kpis(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return order count, revenue, profit, margin and average order value in a single row."""
    return sales.compute_kpis(sales.compute_totals(read_star(spark, warehouse_dir)))


def sales_kpis_by_selection(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the sales KPIs for each filter in the ``report_selections`` table under ``warehouse_dir``."""
    return sales.kpis_by_selection(
        read_star(spark, warehouse_dir), REPORT_SELECTIONS.read(spark, warehouse_dir)
    )


def daily_trend(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return revenue, profit and order count for each day with sales."""
    return sales.to_daily_trend(
        sales.compute_totals(read_star(spark, warehouse_dir), "cal_date")
    )


def regional_performance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return regions ranked by revenue, with their profit and order count."""
    return sales.regional_performance(read_star(spark, warehouse_dir))


def category_performance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return categories ranked by revenue, with their profit, quantity and profit rate."""
    return sales.category_performance(read_star(spark, warehouse_dir))


def profit_status_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count profitable and unprofitable orders."""
    return sales.profit_status_counts(read_star(spark, warehouse_dir))


def filter_options(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the available filter values for the sales report."""
    return sales.filter_options(read_star(spark, warehouse_dir))


def product_analysis_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return product KPIs, categories, top brands, top products and loss-making products from one fact table scan."""
    totals = Workspace(spark, "products").materialize(
        product_totals(spark, warehouse_dir), "totals"
    )
    return products.build_product_analysis(totals)


def product_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return lifetime revenue, quantity, profit and transaction count for each product with sales."""
    star = read_star(spark, warehouse_dir)
    return products.product_totals(star.facts, star[DIM_PRODUCT])


def product_kpis(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return distinct counts of products, brands and categories sold, with totals and the mean product margin."""
    return products.product_kpis(product_totals(spark, warehouse_dir))


def category_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return totals, distinct products sold, margin and revenue share for each category."""
    return products.category_summary(product_totals(spark, warehouse_dir))


def top_brands(
    spark: SparkSession, warehouse_dir: str, *, limit: int = products.TOP_BRANDS
) -> DataFrame:
    """Return the top ``limit`` brands by revenue."""
    return products.top_brands(product_totals(spark, warehouse_dir), limit)


def top_products(
    spark: SparkSession, warehouse_dir: str, *, limit: int = products.TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``limit`` products by revenue."""
    return products.top_products(product_totals(spark, warehouse_dir), limit)


def loss_making_products(
    spark: SparkSession, warehouse_dir: str, *, limit: int = products.TOP_PRODUCTS
) -> DataFrame:
    """Return the products with the largest total losses."""
    return products.loss_making_products(product_totals(spark, warehouse_dir), limit)


def approx_category_products(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return approximate distinct counts of products and brands sold by region and category, with rollups."""
    return sketches.estimate_assortment_cardinalities(read_star(spark, warehouse_dir))


def approx_outlier_fences(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return approximate order revenue quartiles, IQR bounds and outlier counts for each category."""
    revenues = sketches.category_revenues(read_star(spark, warehouse_dir))
    return sketches.compute_outlier_bounds(revenues, Workspace(spark, "fences"))
