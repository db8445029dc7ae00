"""Expected results of the ``maintenance`` jobs, in DuckDB SQL over views named after the tables."""

from tallyloom.plans.loads_sql import WITH_LOADED_UPLOADS
from tallyloom.plans.reports_sql import SALES, sum_money, sum_units
from tallyloom.tables import STAR_TABLES

TABLES_AFTER_SETUP = """
    SELECT 'dim_date' AS table_name, false AS created, count(*) AS row_count FROM dim_date
    UNION ALL SELECT 'dim_product', false, count(*) FROM dim_product
    UNION ALL SELECT unnest(['dim_customer', 'dim_region', 'fact_sales']), true, 0"""

DATA_VERSION = """
    SELECT count(*) AS fact_count, max(created_at) AS last_created_at,
           fact_count || '_' || coalesce(replace(strftime(last_created_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                                         'None') AS version_text
    FROM fact_sales"""

_NATURAL_KEYS = {
    "date": "cal_date",
    "product": "product_name",
    "customer": "customer_name",
    "region": "city,country",
}
_UNIQUE_COLUMNS = [
    *((table.name, "id") for table in STAR_TABLES),
    ("fact_sales", "source_order_id"),
]
_RULES = [
    *(
        (table, key, "not_null", f"count(*) - count({key})")
        for table, key in _UNIQUE_COLUMNS
    ),
    *(
        (table, key, "unique", f"count({key}) - count(DISTINCT {key})")
        for table, key in _UNIQUE_COLUMNS
    ),
    *(
        ("fact_sales", f"{dim}_id", "null_reference", f"count(*) - count({dim}_id)")
        for dim in _NATURAL_KEYS
    ),
    *(
        (
            "fact_sales",
            f"{dim}_id",
            "foreign_key",
            f"count({dim}_id) FILTER ({dim}_id NOT IN (SELECT id FROM dim_{dim}))",
        )
        for dim in _NATURAL_KEYS
    ),
    *(
        (table.name, column, "max_length", f"count(*) FILTER (length({column}) > 200)")
        for table in STAR_TABLES
        for column in table.columns_of_type("string")
    ),
    *(
        (f"dim_{dim}", key, "natural_key", f"count(*) - count(DISTINCT [{key}])")
        for dim, key in _NATURAL_KEYS.items()
    ),
]

CONSTRAINT_VIOLATIONS = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, {count_expr} AS violations"
    f" FROM {table}"
    for table, column, rule, count_expr in _RULES
)

EXPORTED_FACTS = """
    SELECT f.id, source_order_id, cal_date, product_name, customer_name, region_name, quantity,
           if(isfinite(unit_price), unit_price, NULL) AS unit_price, revenue,
           if(isfinite(discount), discount, NULL) AS discount, profit, created_at
    FROM fact_sales AS f
    LEFT JOIN dim_date ON date_id = dim_date.id
    LEFT JOIN dim_product ON product_id = dim_product.id
    LEFT JOIN dim_customer ON customer_id = dim_customer.id
    LEFT JOIN dim_region ON region_id = dim_region.id"""

SEGMENT_TOTALS_AFTER_LOAD = f"""{WITH_LOADED_UPLOADS}
    SELECT cal_date, region_name, category, {sum_money("revenue")} AS daily_revenue, {sum_units("quantity")} AS daily_quantity,
           count(DISTINCT source_order_id) AS nr_orders,
           CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS row_state
    FROM (SELECT *, false AS is_new FROM {SALES} UNION ALL BY NAME SELECT *, true AS is_new FROM added_facts)
    GROUP BY cal_date, region_name, category"""

ROWS_ADDED_PER_ATTEMPT = f"""{WITH_LOADED_UPLOADS},
    growth(table_name, written_by, added, final_count) AS (
        SELECT 'dim_date', 1, count(*) FILTER (is_new), count(*) FROM dates
        UNION ALL SELECT 'dim_product', 1, count(*) FILTER (is_new), count(*) FROM products
        UNION ALL SELECT 'dim_customer', 1, count(*) FILTER (is_new), count(*) FROM customers
        UNION ALL SELECT 'dim_region', 1, count(*) FILTER (is_new), count(*) FROM regions
        UNION ALL SELECT 'fact_sales', 2, count(*), count(*) + (SELECT count(*) FROM fact_sales) FROM added_facts)
    SELECT attempt, table_name, if(attempt = written_by, added, 0) AS rows_added,
           final_count - if(attempt < written_by, added, 0) AS row_count
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM growth)"""
