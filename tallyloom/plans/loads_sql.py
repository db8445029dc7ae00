"""Expected results of the ``loads`` jobs that read ``order_lines``, in DuckDB SQL over views named after the tables."""

from tallyloom.plans.extracts_sql import WITH_LINES, with_brand_sql


def _new_members_sql(table: str, source_key: str, dim_key: str) -> str:
    """Build a subquery that selects the first line of each new dimension member and assigns its surrogate key."""
    return f"""(
        SELECT *, (SELECT coalesce(max(id), 0) FROM {table}) + row_number() OVER (ORDER BY row_seq) AS id
        FROM lines AS line
        WHERE row_seq IN (SELECT min(row_seq) FROM lines AS line GROUP BY {source_key})
          AND NOT EXISTS (SELECT 1 FROM {table} WHERE [{dim_key}] IS NOT DISTINCT FROM [{source_key}]))"""


# Extends WITH_LINES with CTEs for the four post-load dimensions and added_facts.
WITH_LOADED_UPLOADS = f"""{WITH_LINES},
    dates AS (
        SELECT *, false AS is_new FROM dim_date
        UNION ALL
        SELECT id, order_date, year(order_date)::INTEGER, month(order_date)::INTEGER, quarter(order_date)::INTEGER,
               weekofyear(order_date)::INTEGER, true
        FROM {_new_members_sql("dim_date", "line.order_date", "cal_date")}),
    products AS (
        SELECT *, false AS is_new FROM dim_product
        UNION ALL
        SELECT id, product_name, category, subcategory, brand, true
        FROM ({with_brand_sql(_new_members_sql("dim_product", "line.product_name", "product_name"))})),
    customers AS (
        SELECT *, false AS is_new FROM dim_customer
        UNION ALL
        SELECT id, customer_name, email, city, country, segment, true
        FROM {_new_members_sql("dim_customer", "line.customer_name", "customer_name")}),
    regions AS (
        SELECT *, false AS is_new FROM dim_region
        UNION ALL
        SELECT id, city, country, region_name, true
        FROM {_new_members_sql("dim_region", "line.city, line.country", "city, country")}),
    added_facts AS (
        SELECT order_id AS source_order_id, order_date AS cal_date, p.product_name, p.category, p.brand,
               customer_name, r.city, r.country, r.region_name, quantity, unit_price, revenue, discount, profit,
               'CSV Local: ' || file_name AS source_name
        FROM outcomes AS line
        JOIN (FROM products QUALIFY id = max(id) OVER (PARTITION BY product_name)) AS p
          ON p.product_name IS NOT DISTINCT FROM line.product_name
        JOIN (FROM regions QUALIFY id = max(id) OVER (PARTITION BY city, country)) AS r
          ON r.city IS NOT DISTINCT FROM line.city AND r.country IS NOT DISTINCT FROM line.country
        WHERE outcome = 'inserted')"""

FACTS_ADDED_BY_UPLOADS = f"{WITH_LOADED_UPLOADS} SELECT * FROM added_facts"
DATES_AFTER_LOAD = f"{WITH_LOADED_UPLOADS} SELECT * FROM dates"
PRODUCTS_AFTER_LOAD = f"{WITH_LOADED_UPLOADS} SELECT * FROM products"
CUSTOMERS_AFTER_LOAD = f"{WITH_LOADED_UPLOADS} SELECT * FROM customers"
REGIONS_AFTER_LOAD = f"{WITH_LOADED_UPLOADS} SELECT * FROM regions"

FACTS_OF_FIRST_LOAD = f"""{WITH_LINES},
    first_seen AS (
        SELECT *, min(row_seq) OVER (PARTITION BY order_id) AS order_seen,
                  min(row_seq) OVER (PARTITION BY order_date) AS date_seen,
                  min(row_seq) OVER (PARTITION BY product_name) AS product_seen,
                  min(row_seq) OVER (PARTITION BY customer_name) AS customer_seen,
                  min(row_seq) OVER (PARTITION BY city, country) AS region_seen
        FROM lines),
    numbered AS (
        SELECT *, dense_rank() OVER (ORDER BY date_seen) AS date_id,
                  dense_rank() OVER (ORDER BY product_seen) AS product_id,
                  dense_rank() OVER (ORDER BY customer_seen) AS customer_id,
                  dense_rank() OVER (ORDER BY region_seen) AS region_id
        FROM first_seen)
    SELECT row_number() OVER (ORDER BY row_seq) AS id, order_id AS source_order_id,
           date_id, product_id, customer_id, region_id, quantity, revenue, profit
    FROM numbered WHERE order_id IS NOT NULL AND row_seq = order_seen"""

FACTS_PER_ORDER_AND_PRODUCT = f"""{WITH_LINES}
    SELECT order_id AS source_order_id, product_name, order_date AS cal_date, quantity, revenue, profit
    FROM lines WHERE order_id IS NOT NULL
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY order_id, product_name)"""
