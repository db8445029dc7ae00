"""Exact expected results of the ``reports`` jobs, in DuckDB SQL over views named after the tables."""

SALES = """(
    SELECT f.*, cal_date, cal_year, cal_month, region_name, product_name, category, brand,
           CASE WHEN profit > 0 THEN 'Profitabil' ELSE 'Neprofitabil' END AS profit_status
    FROM fact_sales AS f
    JOIN dim_date ON date_id = dim_date.id
    JOIN dim_region ON region_id = dim_region.id
    JOIN dim_product ON product_id = dim_product.id)"""


def sum_money(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(28,4)"


def sum_units(count: str) -> str:
    return f"coalesce(sum({count}), 0)::BIGINT"


def _percent(numerator: str, denominator: str) -> str:
    return f"100 * ({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0)"


def _rounded_percent(numerator: str, denominator: str) -> str:
    """Build a percentage rounded half to even. Both amounts are scaled to integers so rounding ties are exact."""
    return f"round_even((({numerator}) * 100000000)::DOUBLE / nullif((({denominator}) * 10000)::DOUBLE, 0), 0) / 100"


def _rank(order_by: str) -> str:
    return f"(row_number() OVER (ORDER BY {order_by}))::INTEGER AS rank_no"


KPI_COLUMNS = f"""
    count(id) AS total_orders, {sum_money("revenue")} AS total_revenue, {sum_money("profit")} AS total_profit,
    if(total_revenue > 0, {_percent("total_profit", "total_revenue")}, 0) AS profit_margin,
    if(total_orders > 0, total_revenue::DOUBLE / total_orders, 0) AS avg_order_value"""

SALES_DETAIL = f"""
    SELECT id AS order_id, cal_date, cal_year, cal_month, region_name, category, quantity, revenue, profit,
           profit_status
    FROM {SALES}"""

SALES_KPIS = f"SELECT {KPI_COLUMNS} FROM {SALES}"

SALES_KPIS_BY_SELECTION = f"""
    SELECT selection_id, {KPI_COLUMNS}
    FROM report_selections LEFT JOIN {SALES}
      ON (region_names IS NULL OR list_contains(region_names, region_name))
     AND (cal_years IS NULL OR list_contains(cal_years, cal_year))
     AND (categories IS NULL OR list_contains(categories, category))
    GROUP BY selection_id"""

EXECUTIVE_TOTALS = f"""
    SELECT total_revenue, total_profit,
           format('${{:,.2f}}', round_even((total_revenue * 100)::DOUBLE, 0) / 100) AS revenue_text,
           format('${{:,.2f}}', round_even((total_profit * 100)::DOUBLE, 0) / 100) AS profit_text
    FROM ({SALES_KPIS})"""

DAILY_TREND = f"""
    SELECT cal_date, {sum_money("revenue")} AS revenue, {sum_money("profit")} AS profit, count(*) AS nr_orders
    FROM {SALES} WHERE cal_date IS NOT NULL GROUP BY cal_date"""

REGIONAL_PERFORMANCE = f"""
    SELECT *, {_rank("revenue DESC, region_name")}
    FROM (SELECT region_name, {sum_money("revenue")} AS revenue, {sum_money("profit")} AS profit, count(*) AS orders
          FROM {SALES} WHERE region_name IS NOT NULL GROUP BY region_name)"""

CATEGORY_PERFORMANCE = f"""
    SELECT *, {_rounded_percent("profit", "revenue")} AS profit_rate, {_rank("revenue DESC, category")}
    FROM (SELECT category, {sum_money("revenue")} AS revenue, {sum_money("profit")} AS profit, {sum_units("quantity")} AS quantity
          FROM {SALES} WHERE category IS NOT NULL GROUP BY category)"""

PROFIT_STATUS_COUNTS = f"""
    SELECT profit_status, count(*) AS nr_comenzi, {_percent("count(*)", "sum(count(*)) OVER ()")} AS share_pct
    FROM {SALES} GROUP BY profit_status"""

FILTER_OPTIONS = f"""
    SELECT 'region' AS filter_name, region_name AS option_value, {_rank("region_name")}, true AS is_default
    FROM {SALES} WHERE region_name IS NOT NULL GROUP BY region_name
    UNION ALL
    SELECT 'category', category, {_rank("category")}, true
    FROM {SALES} WHERE category IS NOT NULL GROUP BY category
    UNION ALL
    SELECT 'year', cal_year::VARCHAR, {_rank("cal_year DESC")}, cal_year = max(cal_year) OVER ()
    FROM {SALES} WHERE cal_year IS NOT NULL GROUP BY cal_year"""

_SECTION_SUMS = f"""
    count(*) AS orders, {sum_money("revenue")} AS revenue, {sum_money("profit")} AS profit, {sum_units("quantity")} AS quantity"""

SALES_OVERVIEW = f"""
    WITH latest AS (FROM {SALES} QUALIFY cal_year = max(cal_year) OVER ()),
    sections AS (
        SELECT 'total' AS section, 'ALL' AS label, {_SECTION_SUMS} FROM latest
        UNION ALL SELECT 'day', cal_date::VARCHAR, {_SECTION_SUMS} FROM latest GROUP BY cal_date
        UNION ALL SELECT 'region', region_name, {_SECTION_SUMS} FROM latest GROUP BY region_name
        UNION ALL SELECT 'category', category, {_SECTION_SUMS} FROM latest GROUP BY category
        UNION ALL SELECT 'status', profit_status, {_SECTION_SUMS} FROM latest GROUP BY profit_status)
    SELECT *, if(section = 'total' AND revenue <= 0, 0, {_percent("profit", "revenue")}) AS profit_margin,
              if(orders > 0, revenue::DOUBLE / orders, 0) AS avg_order_value
    FROM sections WHERE label IS NOT NULL"""

PRODUCT_TOTALS = """
    SELECT p.id, product_name, category, subcategory, brand,
           sum(revenue)::DECIMAL(28,4) AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
           sum(profit)::DECIMAL(28,4) AS total_profit, count(*) AS nr_tranzactii
    FROM fact_sales JOIN dim_product AS p ON product_id = p.id
    GROUP BY ALL"""

PRODUCT_KPIS = f"""
    SELECT count(DISTINCT product_name) AS total_products, count(DISTINCT brand) AS total_brands,
           count(DISTINCT category) AS total_categories,
           {sum_money("t.total_revenue")} AS total_revenue, {sum_money("t.total_profit")} AS total_profit,
           if(sum(t.total_revenue) > 0, avg({_percent("t.total_profit", "t.total_revenue")}), 0) AS avg_profit_margin
    FROM ({PRODUCT_TOTALS}) AS t"""


def _aggregate_products_by(group_column: str) -> str:
    return f"""(
    SELECT {group_column}, {sum_money("total_revenue")} AS revenue, {sum_money("total_profit")} AS profit,
           {sum_units("total_quantity")} AS quantity, count(DISTINCT product_name) AS nr_produse,
           {_rounded_percent("profit", "revenue")} AS profit_margin
    FROM ({PRODUCT_TOTALS}) WHERE {group_column} IS NOT NULL GROUP BY {group_column})"""


CATEGORY_SUMMARY = f"""
    SELECT *, {_percent("revenue", "sum(revenue) OVER ()")} AS revenue_share, {_rank("revenue DESC, category")}
    FROM {_aggregate_products_by("category")}"""

TOP_BRANDS = f"""
    SELECT {_rank("revenue DESC, brand")}, *
    FROM {_aggregate_products_by("brand")} WHERE brand <> 'Necunoscut' ORDER BY rank_no LIMIT 15"""

TOP_PRODUCTS = f"""
    SELECT {_rank("total_revenue DESC, product_name NULLS LAST, id")}, product_name, category, subcategory, brand,
           left(product_name, 35) AS display_name, total_revenue, total_profit, total_quantity, nr_tranzactii,
           {_rounded_percent("total_profit", "total_revenue")} AS profit_margin
    FROM ({PRODUCT_TOTALS}) WHERE total_revenue IS NOT NULL ORDER BY rank_no LIMIT 10"""

LOSS_MAKING_PRODUCTS = f"""
    SELECT {_rank("total_profit, total_revenue DESC NULLS LAST, product_name NULLS LAST, id")},
           product_name, category, subcategory, brand, total_revenue, total_profit,
           {_percent("total_profit", "total_revenue")} AS profit_margin
    FROM ({PRODUCT_TOTALS}) WHERE total_profit < 0 ORDER BY rank_no LIMIT 10"""

PRODUCT_ANALYSIS = f"""
    SELECT 'total' AS section, 1 AS rank_no, 'ALL' AS label, total_revenue AS revenue, total_profit AS profit,
           total_products AS nr_produse, avg_profit_margin AS profit_margin, total_brands, total_categories
    FROM ({PRODUCT_KPIS})
    UNION ALL SELECT 'category', rank_no, category, revenue, profit, nr_produse, profit_margin, NULL, NULL
    FROM ({CATEGORY_SUMMARY})
    UNION ALL SELECT 'brand', rank_no, brand, revenue, profit, nr_produse, profit_margin, NULL, NULL
    FROM ({TOP_BRANDS})
    UNION ALL SELECT 'top_product', rank_no, product_name, total_revenue, total_profit, NULL, profit_margin, NULL, NULL
    FROM ({TOP_PRODUCTS})
    UNION ALL SELECT 'loss_product', rank_no, product_name, total_revenue, total_profit, NULL, profit_margin, NULL, NULL
    FROM ({LOSS_MAKING_PRODUCTS})"""
