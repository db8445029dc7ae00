"""DuckDB SQL equivalents of the jobs in ``extracts``, run against views named after the tables."""

_WHITE_SPACE = r"\t-\r \x{85}\p{Z}"


def _nullif_missing(column: str) -> str:
    null_markers = (
        "'', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'"
    )
    return f"CASE WHEN {column} NOT IN ({null_markers}) THEN {column} END"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$', '', 'g')"


def _parse_number(column: str, sql_type: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST(trim({column}) AS {sql_type}) END"


def _capitalize(word: str) -> str:
    stripped = f"regexp_replace({word}, '^[^A-Za-z0-9&]+|[^A-Za-z0-9&]+$', '', 'g')"
    return f"upper(left({stripped}, 1)) || lower(substr({stripped}, 2))"


def with_brand_sql(relation: str) -> str:
    """Build a query that adds a ``brand`` column, derived from ``product_name``, to ``relation``."""
    return rf"""
    SELECT * EXCLUDE (spaced, maker, words, first_word),
           CASE WHEN product_name IS NULL THEN 'Necunoscut'
                WHEN maker <> '' THEN {_capitalize("maker")}
                WHEN first_word IS NULL THEN 'Brand Necunoscut'
                WHEN words[first_word + 1] = '&' AND len(words) >= first_word + 2
                THEN {_capitalize("words[first_word]")} || ' & ' || {_capitalize("words[first_word + 2]")}
                ELSE {_capitalize("words[first_word]")} END AS brand
    FROM (
        SELECT *, list_position([regexp_matches(word, '[A-Za-z]') FOR word IN words], true) AS first_word
        FROM (
            SELECT *, replace(product_name, chr(239) || chr(191) || chr(189), ' ') AS spaced,
                   regexp_extract(spaced, '(?:^|[^\pL\pN_])[bB][yY][{_WHITE_SPACE}]+([A-Za-z0-9&]+)', 1) AS maker,
                   regexp_extract_all(spaced, '[^{_WHITE_SPACE}]+') AS words
            FROM {relation}))"""


_TYPED_LINES = f"""
    SELECT row_seq, file_name, uploaded_at,
           nullif({_trim(_nullif_missing("order_id"))}, '') AS order_id,
           CASE WHEN regexp_full_match(trim(raw.order_date, ' '),
                     '([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})'
                     || '( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                THEN try_strptime(split_part(trim(raw.order_date), ' ', 1), ['%m/%d/%Y', '%Y-%m-%d'])::DATE
           END AS order_date,
           {_nullif_missing("product_name")} AS product_name,
           {_nullif_missing("category")} AS category,
           {_nullif_missing("subcategory")} AS subcategory,
           {_nullif_missing("customer_name")} AS customer_name,
           {_nullif_missing("city")} AS city,
           {_nullif_missing("country")} AS country,
           {_nullif_missing("region_name")} AS region_name,
           {_nullif_missing("segment")} AS segment,
           CASE WHEN units = floor(units) THEN TRY_CAST(units AS INTEGER) END AS quantity,
           amount::DOUBLE / nullif(units, 0) AS unit_price,
           amount AS revenue,
           CASE WHEN isfinite(rebate) THEN rebate END AS discount,
           {_parse_number("profit", "DECIMAL(18,4)")} AS profit,
           coalesce({_nullif_missing("email")}, 'email@customer.com') AS email
    FROM (SELECT *, {_parse_number("quantity", "DOUBLE")} AS units,
                    {_parse_number("sales_amount", "DECIMAL(18,4)")} AS amount,
                    {_parse_number("discount", "DOUBLE")} AS rebate
          FROM order_lines) AS raw"""

# Shared CTEs: typed_lines, lines (valid lines only), stored_orders, and outcomes (lines with their load outcome).
WITH_LINES = f"""
    WITH typed_lines AS ({_TYPED_LINES}),
    lines AS (SELECT * FROM typed_lines WHERE order_date IS NOT NULL AND quantity IS NOT NULL AND revenue IS NOT NULL),
    stored_orders AS (SELECT {_trim("source_order_id")} AS order_id FROM fact_sales),
    outcomes AS (
        SELECT *, CASE WHEN order_id IS NULL THEN 'no_order_id'
                       WHEN order_id IN (SELECT order_id FROM stored_orders) THEN 'already_stored'
                       WHEN row_seq = min(row_seq) OVER (PARTITION BY order_id) THEN 'inserted'
                       ELSE 'later_line' END AS outcome
        FROM lines)"""

CLEAN_ORDER_LINES = f"{WITH_LINES} SELECT * EXCLUDE (file_name, uploaded_at) FROM lines"

REJECTED_ORDER_LINES = f"""{WITH_LINES}
    SELECT row_seq, raw.file_name,
           CASE WHEN typed.order_date IS NULL THEN 'bad_date'
                WHEN typed.quantity IS NULL THEN 'bad_quantity'
                WHEN typed.revenue IS NULL THEN 'bad_revenue'
                WHEN typed.order_id IS NULL THEN 'no_order_id' END AS reason,
           CASE reason WHEN 'bad_date' THEN raw.order_date
                       WHEN 'bad_quantity' THEN raw.quantity
                       WHEN 'bad_revenue' THEN raw.sales_amount
                       ELSE raw.order_id END AS raw_value
    FROM typed_lines AS typed JOIN order_lines AS raw USING (row_seq)
    WHERE reason IS NOT NULL"""

NEW_PRODUCT_BRANDS = WITH_LINES + with_brand_sql(
    "(SELECT product_name FROM lines EXCEPT SELECT product_name FROM dim_product)"
)

FIRST_ORDER_LINES = f"""{WITH_LINES}
    SELECT order_id, row_seq, order_date, product_name, customer_name, quantity, revenue, profit,
           count(*) OVER (PARTITION BY order_id) - 1 AS dropped_lines
    FROM lines WHERE order_id IS NOT NULL
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY order_id)"""

UNLOADED_ORDER_LINES = f"""{WITH_LINES}
    SELECT row_seq, order_id, order_date, product_name, quantity, revenue
    FROM outcomes WHERE outcome IN ('inserted', 'later_line')"""

RESOLVED_FACT_KEYS = f"""{WITH_LINES},
    resolved AS (
        SELECT order_id, row_seq,
               (SELECT max(id) FROM dim_date WHERE cal_date = line.order_date) AS date_id,
               (SELECT max(id) FROM dim_product WHERE product_name IS NOT DISTINCT FROM line.product_name)
                   AS product_id,
               (SELECT max(id) FROM dim_customer WHERE customer_name IS NOT DISTINCT FROM line.customer_name)
                   AS customer_id,
               (SELECT max(id) FROM dim_region
                WHERE city IS NOT DISTINCT FROM line.city AND country IS NOT DISTINCT FROM line.country) AS region_id
        FROM lines AS line
        WHERE row_seq IN (SELECT min(row_seq) FROM lines WHERE order_id IS NOT NULL GROUP BY order_id))
    SELECT *, nullif(concat_ws(',', if(date_id IS NULL, 'date', NULL), if(product_id IS NULL, 'product', NULL),
                               if(customer_id IS NULL, 'customer', NULL), if(region_id IS NULL, 'region', NULL)),
                     '') AS unresolved
    FROM resolved"""

UPLOAD_OUTCOMES = f"""{WITH_LINES}
    SELECT raw.file_name, raw.uploaded_at, count(*) AS extracted, count(outcome) AS valid,
           count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome IN ('already_stored', 'later_line')) AS skipped,
           count(*) FILTER (outcome = 'no_order_id') AS errors
    FROM order_lines AS raw LEFT JOIN outcomes USING (row_seq)
    GROUP BY ALL"""

REVENUE_OUTCOMES = f"""{WITH_LINES}
    SELECT strftime(order_date, '%Y-%m') AS order_month, outcome, count(*) AS line_count,
           sum(revenue)::DECIMAL(28,4) AS revenue
    FROM outcomes GROUP BY ALL"""

OVERLONG_VALUES = f"""{WITH_LINES}
    SELECT row_seq, column_name, length(cell)::INTEGER AS char_count
    FROM lines UNPIVOT (cell FOR column_name IN (order_id, product_name, category, subcategory, customer_name,
                                                 city, country, region_name, segment, email))
    WHERE length(cell) > 200"""
