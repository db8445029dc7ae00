"""Sales report aggregations by date, region and category.

A sale is a fact row with a match in the date, region and product dimensions. The customer dimension is not used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    when,
)

from tallyloom.functions.money import (
    count_sum,
    format_currency,
    money_sum,
    percent,
    profit_status,
    ratio,
    rounded_percent,
)
from tallyloom.operators.dimensions import DATE, PRODUCT, REGION
from tallyloom.operators.lookup import Lookup, join_lookups
from tallyloom.operators.ordering import with_rank
from tallyloom.session import fits_broadcast
from tallyloom.tables import Star


@dataclass(frozen=True)
class SalesFilter:
    """Filter criteria for a sales report. None disables a filter, and an empty list matches no rows."""

    regions: Sequence[str] | None = None
    years: Sequence[int] | None = None
    categories: Sequence[str] | None = None

    def apply(self, sales: DataFrame) -> DataFrame:
        filters = {
            "region_name": self.regions,
            "cal_year": self.years,
            "category": self.categories,
        }
        for column, values in filters.items():
            if values is not None:
                sales = sales.where(col(column).isin(list(values)))
        return sales


def enrich_sales(
    star: Star, product_columns: Sequence[str] = ("category",)
) -> DataFrame:
    """Join the facts to their date, region and product attributes."""
    return join_lookups(
        star.facts,
        DATE.attributes(star, "cal_date", "cal_year", "cal_month"),
        REGION.attributes(star, "region_name"),
        PRODUCT.attributes(star, *product_columns),
        how="inner",
        unique_column="id",
    )


def sales_detail(star: Star) -> DataFrame:
    """Return one row per sale. ``order_id`` is the fact's surrogate key, not the source order id."""
    columns = (
        "cal_date",
        "cal_year",
        "cal_month",
        "region_name",
        "category",
        "quantity",
        "revenue",
        "profit",
    )
    return enrich_sales(star).select(
        col("id").alias("order_id"),
        *columns,
        profit_status("profit").alias("profit_status"),
    )


def aggregate_sales(
    df: DataFrame, *group_by: str, latest: Sequence[str] = ()
) -> DataFrame:
    """Sum ``orders``, ``revenue``, ``profit`` and ``quantity``, and take the maximum of each ``latest`` column.

    Nulls are ignored and empty sums are 0. The result can be re-aggregated at a coarser grain.
    """
    return df.groupBy(*group_by).agg(
        count_sum("orders").alias("orders"),
        money_sum("revenue").alias("revenue"),
        money_sum("profit").alias("profit"),
        count_sum("quantity").alias("quantity"),
        *(F.max(column).alias(column) for column in latest),
    )


def compute_totals(
    star: Star,
    *group_by: str,
    selection: SalesFilter = SalesFilter(),
    latest: Sequence[str] = (),
) -> DataFrame:
    """Apply ``aggregate_sales`` to the selected sales, grouped by any of ``cal_date``, ``cal_year``,
    ``region_name``, ``product_id``, ``category`` and ``profit_status``.
    """
    sales = _join_dates_and_regions(star, selection).withColumns(
        {"orders": lit(1), "profit_status": profit_status("profit")}
    )
    products = _filter_products(star, selection)
    if "category" not in group_by:
        products = products.drop("category")
    if "cal_date" in group_by and "product_id" not in group_by:
        # Skip pre-aggregation: nearly every (product, day) group has one row, so it would not shrink the join.
        with_products = join_lookups(
            sales, Lookup(products, ["product_id"]), how="inner", unique_column="id"
        )
        return aggregate_sales(with_products, *group_by, latest=latest)
    if not fits_broadcast(products):
        # The join will shuffle. Pre-aggregate to one row per product and group so best sellers do not skew it.
        sales_keys = (column for column in group_by if column not in products.columns)
        sales = aggregate_sales(sales, "product_id", *sales_keys, latest=latest)
    return aggregate_sales(sales.join(products, "product_id"), *group_by, latest=latest)


def filter_by_years(star: Star, selection: SalesFilter) -> Star:
    """Filter the facts to the selected years, defaulting to the latest year with matching sales.

    Filtering on date ids allows predicate pushdown. The date dimension has one row per day, so the cost of
    collecting it is independent of sales volume.
    """
    ids_by_year = dict(
        star[DATE.table]
        .dropna(subset="cal_year")
        .groupBy("cal_year")
        .agg(collect_list("id"))
        .collect()
    )

    def filter_facts(years: Sequence[int]) -> Star:
        date_ids = ", ".join(
            f"{date_id}L" for year in years for date_id in ids_by_year.get(year, ())
        )
        return star.where(f"date_id IN ({date_ids or 'NULL'})")

    if selection.years is not None:
        return filter_facts(selection.years)
    products = _filter_products(star, selection).drop("category")
    for year in sorted(ids_by_year, reverse=True):
        sold_ids = _join_dates_and_regions(
            candidate := filter_facts([year]), selection
        ).select("product_id")
        if (
            not (sold_ids if fits_broadcast(products) else sold_ids.distinct())
            .join(products, "product_id")
            .isEmpty()
        ):
            return candidate
    return filter_facts([])


def compute_kpis(totals: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Compute KPIs from the output of ``aggregate_sales``. The margin is 0 unless revenue is positive."""
    return totals.select(
        *passthrough_columns,
        col("orders").alias("total_orders"),
        col("revenue").alias("total_revenue"),
        col("profit").alias("total_profit"),
        _profit_margin().alias("profit_margin"),
        _average_order_value().alias("avg_order_value"),
    )


def kpis_by_selection(star: Star, selections: DataFrame) -> DataFrame:
    """Compute KPIs for each row of a ``report_selections`` table in a single pass over the facts."""
    # To allow an equi-join on region, emit each aggregate row under both its region and an "any region" wildcard key.
    totals = compute_totals(star, "region_name", "cal_year", "category").selectExpr(
        "*", "explode(array(array(), array(region_name))) AS region_key"
    )
    exploded_selections = selections.selectExpr(
        "*",
        """explode(coalesce(transform(array_distinct(array_compact(region_names)), name -> array(name)),
                            array(array()))) AS region_key""",
    )
    matched = exploded_selections.join(totals, "region_key").where(
        "(cal_years IS NULL OR array_contains(cal_years, cal_year))"
        " AND (categories IS NULL OR array_contains(categories, category))"
    )
    including_empty = matched.unionByName(
        selections.select("selection_id"), allowMissingColumns=True
    )
    return compute_kpis(
        aggregate_sales(including_empty, "selection_id"), "selection_id"
    )


def executive_totals(star: Star) -> DataFrame:
    return compute_totals(star).select(
        col("revenue").alias("total_revenue"),
        col("profit").alias("total_profit"),
        format_currency("revenue").alias("revenue_text"),
        format_currency("profit").alias("profit_text"),
    )


def to_daily_trend(daily_totals: DataFrame) -> DataFrame:
    dated_totals = daily_totals.where("cal_date IS NOT NULL")
    return dated_totals.selectExpr(
        "cal_date", "revenue", "profit", "orders AS nr_orders"
    )


def regional_performance(star: Star) -> DataFrame:
    regions = compute_totals(star, "region_name").where("region_name IS NOT NULL")
    return with_rank(
        regions.select("region_name", "revenue", "profit", "orders"),
        desc("revenue"),
        "region_name",
    )


def rank_yearly_regions_with_delta(star: Star, added_after_id: int) -> DataFrame:
    """Rank regions by revenue within each year, with the delta from facts whose id exceeds ``added_after_id``."""
    is_added = f"id > {added_after_id}"
    regions = (
        enrich_sales(star, product_columns=())
        .where("cal_year IS NOT NULL AND region_name IS NOT NULL")
        .groupBy("cal_year", "region_name")
        .agg(
            money_sum("revenue").alias("revenue"),
            money_sum("profit").alias("profit"),
            count("*").alias("orders"),
            count_if(expr(is_added)).alias("added_orders"),
            money_sum(f"if({is_added}, revenue, NULL)").alias("added_revenue"),
        )
    )
    return with_rank(regions, desc("revenue"), "region_name", within=["cal_year"])


def category_performance(star: Star) -> DataFrame:
    categories = compute_totals(star, "category").where("category IS NOT NULL")
    profit_rate = rounded_percent("profit", "revenue").alias("profit_rate")
    metrics = categories.select(
        "category", "revenue", "profit", "quantity", profit_rate
    )
    return with_rank(metrics, desc("revenue"), "category")


def profit_status_counts(star: Star) -> DataFrame:
    share = percent("orders", "sum(orders) OVER ()").alias("share_pct")
    return compute_totals(star, "profit_status").select(
        "profit_status", col("orders").alias("nr_comenzi"), share
    )


def filter_options(star: Star) -> DataFrame:
    """Return the regions, categories and years with sales, ranked for display. The default year is the latest."""
    options = compute_totals(star, "region_name", "category", "cal_year").selectExpr(
        """stack(3, 'region', region_name, NULL,
                    'category', category, NULL,
                    'year', string(cal_year), cal_year) AS (filter_name, option_value, year)"""
    )
    distinct = options.where("option_value IS NOT NULL").distinct()
    ranked = with_rank(
        distinct, desc("year"), "option_value", within=["filter_name"]
    ).drop("year")
    return ranked.withColumn("is_default", expr("filter_name != 'year' OR rank_no = 1"))


def build_overview(star: Star, selection: SalesFilter = SalesFilter()) -> DataFrame:
    """Build the ``total``, ``day``, ``region``, ``category`` and ``status`` sections in one pass over the facts.

    If ``selection.years`` is None, the latest year with matching sales is used.
    """
    group_by = ("cal_date", "region_name", "category", "profit_status")
    totals = compute_totals(
        filter_by_years(star, selection), *group_by, selection=selection
    )
    unpivoted = totals.selectExpr(
        "*",
        """stack(5, 'total', 'ALL', 'day', string(cal_date), 'region', region_name,
                    'category', category, 'status', profit_status) AS (section, label)""",
    ).where("label IS NOT NULL")
    total_placeholder = totals.sparkSession.sql(
        "SELECT 'total' AS section, 'ALL' AS label"
    )
    sections = aggregate_sales(
        unpivoted.unionByName(total_placeholder, allowMissingColumns=True),
        "section",
        "label",
    )
    margin = when(col("section") == "total", _profit_margin()).otherwise(
        percent("profit", "revenue")
    )
    return sections.withColumns(
        {"profit_margin": margin, "avg_order_value": _average_order_value()}
    )


def _join_dates_and_regions(star: Star, selection: SalesFilter) -> DataFrame:
    """Join the facts to the date and region dimensions, then apply the region and year filters."""
    lookups = DATE.attributes(star, "cal_date", "cal_year"), REGION.attributes(
        star, "region_name"
    )
    joined = join_lookups(star.facts, *lookups, how="inner", unique_column="id")
    return SalesFilter(selection.regions, selection.years).apply(joined)


def _filter_products(star: Star, selection: SalesFilter) -> DataFrame:
    return SalesFilter(categories=selection.categories).apply(
        PRODUCT.attributes(star, "category").table
    )


def _profit_margin() -> Column:
    return when(col("revenue") > 0, percent("profit", "revenue")).otherwise(0.0)


def _average_order_value() -> Column:
    return coalesce(ratio("revenue", "orders"), lit(0.0))
