"""Reference queries for the load jobs, written in DuckDB SQL over the snapshot's tables.

New surrogate keys may be any unused numbers and are returned as null. ``created_at`` is omitted.
"""

from starloom.functions.sql import (
    as_date,
    as_double,
    as_int,
    date_key,
    decimal_sum,
    normalize_text,
    total,
)

STAGED_CUSTOMERS = f"""
SELECT customer_id, name, email, city, {as_date("signup_date")} AS signup_date
FROM customer_feed WHERE customer_id <> ''
"""

STAGED_PRODUCTS = f"""
SELECT product_id, product_name, category, {as_double("price")} AS price FROM product_feed
"""

TYPED_ORDERS = f"""
SELECT order_id, customer_id, product_id, {as_date("order_date")} AS order_date,
       {as_int("quantity")} AS quantity, {as_double("amount")} AS amount, status
FROM order_feed
"""

STAGED_ORDERS = f"SELECT DISTINCT * FROM ({TYPED_ORDERS})"

LATEST_ORDER_MESSAGES = """
SELECT * FROM order_updates WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, update_id DESC) = 1
"""

LANDED_CSV_FIELDS = """
SELECT 'customers.csv' AS source_file, coalesce(COLUMNS(*), '') FROM customer_feed
UNION ALL BY NAME SELECT 'products.csv' AS source_file, coalesce(COLUMNS(*), '') FROM product_feed
UNION ALL BY NAME SELECT 'orders.csv' AS source_file, coalesce(COLUMNS(*), '') FROM order_feed
"""

FEED_COLUMNS = {
    ("customers.csv", "customer_feed"): "customer_id name email city signup_date",
    ("products.csv", "product_feed"): "product_id product_name category price",
    ("orders.csv", "order_feed"): (
        "order_id customer_id product_id order_date quantity amount status"
    ),
}

CSV_COLUMN_SIZES = "UNION ALL".join(f"""
    SELECT '{file}' AS source_file, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER (coalesce({column}, '') = '') AS empty_count,
           coalesce(sum(length({column})), 0)::BIGINT AS char_count
    FROM {feed}
    """ for (file, feed), columns in FEED_COLUMNS.items() for column in columns.split())

# DuckDB's parser accepts NaN, Infinity and trailing commas, so check for them outside strings.
CLASSIFIED_JSON = r"""
SELECT *, CASE
    WHEN raw_json IS NULL OR regexp_full_match(raw_json, '[ \t\r\n]*') THEN 'empty'
    WHEN document IS NULL
      OR regexp_matches(regexp_replace(raw_json, '"([^"\\]|\\.)*"', '""', 'g'),
                        '(?i)nan|inf|,\s*[\]}]')
      OR (SELECT count(*) > count(DISTINCT (parent, key)) FROM json_tree(document)) THEN 'malformed'
    WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
    ELSE 'landed' END AS outcome
FROM (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS document FROM json_records)
"""

JSON_OBJECTS = f"SELECT * FROM ({CLASSIFIED_JSON}) WHERE outcome = 'landed'"

JSON_OUTCOMES = f"""
SELECT record_id, source_file, outcome,
       CASE WHEN outcome = 'landed' THEN len(json_keys(document))::INT END AS field_count
FROM ({CLASSIFIED_JSON})
"""


def _json_text(
    path: str, types: str = "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'"
) -> str:
    has_allowed_type = f"json_type(document, '$.{path}') IN ({types})"
    return f"CASE WHEN {has_allowed_type} THEN json_extract_string(document, '$.{path}') END"


_FEEDS_FROM_JSON = ", ".join(f"""
    {feed} AS (
        SELECT {", ".join(f"{_json_text(column)} AS {column}" for column in columns.split())}
        FROM objects WHERE source_file = '{file}')
    """ for (file, feed), columns in FEED_COLUMNS.items())

STAGED_JSON = f"""
WITH objects AS ({JSON_OBJECTS}), {_FEEDS_FROM_JSON}
SELECT 'customers.csv' AS source_file, * FROM ({STAGED_CUSTOMERS})
UNION ALL BY NAME SELECT 'products.csv' AS source_file, * FROM ({STAGED_PRODUCTS})
UNION ALL BY NAME SELECT 'orders.csv' AS source_file, * FROM ({STAGED_ORDERS})
"""

ORDER_DETAILS = f"""
SELECT record_id,
       {_json_text("channel", "'VARCHAR'")} AS channel,
       ({_json_text("gift", "'BOOLEAN'")})::BOOLEAN AS gift,
       {as_int(_json_text("shipping.floor"))} AS shipping_floor,
       {as_double(_json_text("amount"))} AS amount,
       {as_date(_json_text("order_date"))} AS order_date,
       (len(list_filter(
            json_type(document,
                      ['$.channel', '$.gift', '$.shipping.floor', '$.amount', '$.order_date']),
            lambda kind: kind <> 'NULL'))
        - (channel IS NOT NULL)::INT - (gift IS NOT NULL)::INT - (shipping_floor IS NOT NULL)::INT
        - (amount IS NOT NULL)::INT - (order_date IS NOT NULL)::INT)::INT AS bad_fields
FROM ({JSON_OBJECTS})
"""

DEDUPLICATED_ORDERS = f"""
SELECT * EXCLUDE (copies), sum(copies) OVER (PARTITION BY order_id)::BIGINT AS row_count,
       count(*) OVER (PARTITION BY order_id) AS variant_count
FROM (SELECT *, count(*) AS copies FROM ({TYPED_ORDERS}) WHERE order_id <> '' GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date DESC, customer_id DESC, product_id DESC,
             quantity DESC, amount DESC, status DESC
) = 1
"""

DEDUPLICATED_PRODUCTS = f"""
SELECT * FROM ({STAGED_PRODUCTS}) WHERE product_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY price DESC, category DESC, product_name DESC) = 1
"""

MERGED_PRODUCTS = f"""
WITH delivered AS ({DEDUPLICATED_PRODUCTS})
SELECT * FROM dim_product ANTI JOIN delivered USING (product_id)
UNION ALL
SELECT product_sk, delivered.* FROM delivered LEFT JOIN dim_product USING (product_id)
"""

VERSIONED_CUSTOMERS = f"""
WITH staged AS ({STAGED_CUSTOMERS}),
judged AS (
    SELECT *, is_current AND EXISTS (
        FROM staged s
        WHERE s.customer_id = d.customer_id AND (s.email <> d.email OR s.city <> d.city)
    ) AS expires
    FROM dim_customer d),
kept AS (
    SELECT * EXCLUDE (expires) REPLACE (
        if(expires, DATE '2025-06-30', effective_end_date) AS effective_end_date,
        if(expires, false, is_current) AS is_current)
    FROM judged)
SELECT * FROM kept
UNION ALL
SELECT NULL, customer_id, name, email, city, DATE '2025-07-01', NULL, true
FROM staged ANTI JOIN (FROM kept WHERE is_current) USING (customer_id)
"""

NULL_SAFE_VERSIONED_CUSTOMERS = """
WITH agreed AS (
    FROM (SELECT DISTINCT customer_id, name, email, city FROM customer_feed WHERE customer_id <> '')
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1),
staying AS (
    SELECT customer_id, max(customer_sk) AS customer_sk
    FROM dim_customer d JOIN agreed a USING (customer_id)
    WHERE is_current AND d.email IS NOT DISTINCT FROM a.email AND d.city IS NOT DISTINCT FROM a.city
    GROUP BY ALL),
judged AS (
    SELECT *, is_current AND customer_id IN (SELECT customer_id FROM agreed)
              AND customer_sk NOT IN (SELECT customer_sk FROM staying) AS expires
    FROM dim_customer)
SELECT * EXCLUDE (expires) REPLACE (
    if(expires, DATE '2025-06-30', effective_end_date) AS effective_end_date,
    if(expires, false, is_current) AS is_current)
FROM judged
UNION ALL
SELECT NULL, customer_id, name, email, city, DATE '2025-07-01', NULL, true
FROM agreed ANTI JOIN staying USING (customer_id)
"""

EXTENDED_LOCATIONS = f"""
SELECT * FROM dim_location
UNION ALL
SELECT DISTINCT NULL, city, NULL, 'INDIA'
FROM ({STAGED_CUSTOMERS}) ANTI JOIN dim_location USING (city) WHERE city IS NOT NULL
"""

EXTENDED_CALENDAR = f"""
SELECT * FROM dim_date
UNION ALL
SELECT DISTINCT {date_key("order_date")} AS date_sk, order_date, strftime(order_date, '%a'),
       strftime(order_date, '%b'), quarter(order_date)::INT, year(order_date)::INT
FROM ({TYPED_ORDERS})
WHERE order_date IS NOT NULL AND date_sk NOT IN (SELECT d.date_sk FROM dim_date d)
"""

INSERTED_FACTS = f"""
SELECT o.*, s.city, c.customer_sk, c.email, c.effective_start_date AS version_start,
       c.version_no, p.product_no, p.category, {date_key("order_date")} AS date_sk
FROM (SELECT *, row_number() OVER () AS order_no FROM ({STAGED_ORDERS})) o
JOIN (SELECT *, row_number() OVER () AS version_no FROM ({VERSIONED_CUSTOMERS})) c
  ON c.customer_id = o.customer_id AND c.is_current
JOIN (SELECT *, coalesce(product_sk::VARCHAR, 'new ' || product_id) AS product_no
      FROM ({MERGED_PRODUCTS})) p ON p.product_id = o.product_id
JOIN ({STAGED_CUSTOMERS}) s ON s.customer_id = o.customer_id AND s.city IS NOT NULL
WHERE order_date IS NOT NULL
"""

RETAINED_FACTS = "SELECT * FROM fact_orders ANTI JOIN order_feed USING (order_id)"

LOADED_FACTS = f"""
SELECT order_sk, order_id, customer_id, effective_start_date AS version_start, product_id, l.city,
       date_sk, quantity, total_amount, status, false AS is_new
FROM ({RETAINED_FACTS})
LEFT JOIN dim_customer USING (customer_sk)
LEFT JOIN dim_product USING (product_sk)
LEFT JOIN dim_location l USING (location_sk)
UNION ALL
SELECT NULL, order_id, customer_id, version_start, product_id, city, date_sk, quantity, amount,
       status, true
FROM ({INSERTED_FACTS})
"""

INITIAL_FACTS = f"""
SELECT NULL::BIGINT AS order_sk, order_id, customer_id, v.email, product_id,
       {date_key("order_date")} AS date_sk, s.city, quantity, amount AS total_amount, status
FROM ({STAGED_ORDERS})
JOIN ({STAGED_CUSTOMERS}) v USING (customer_id)
JOIN ({STAGED_CUSTOMERS}) s USING (customer_id)
JOIN ({DEDUPLICATED_PRODUCTS}) USING (product_id)
WHERE order_date IS NOT NULL AND s.city IS NOT NULL
"""

_DIMENSION_CHANGES = "UNION ALL".join(
    f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before,
           count(*) - (SELECT count(*) FROM {name}) AS rows_inserted,
           (SELECT count(*) FROM (FROM {name} EXCEPT FROM ({load_query}))) AS rows_updated,
           0::BIGINT AS rows_deleted, count(*) AS rows_after
    FROM ({load_query})
    """
    for name, load_query in {
        "dim_product": MERGED_PRODUCTS,
        "dim_customer": VERSIONED_CUSTOMERS,
        "dim_location": EXTENDED_LOCATIONS,
        "dim_date": EXTENDED_CALENDAR,
    }.items()
)

STAR_CHANGES = f"""
{_DIMENSION_CHANGES}
UNION ALL
SELECT 'fact_orders', (SELECT count(*) FROM fact_orders), count(*) FILTER (is_new), 0,
       (SELECT count(*) FROM fact_orders SEMI JOIN order_feed USING (order_id)), count(*)
FROM ({LOADED_FACTS})
"""

DENSE_ORDER_KEYS = """
WITH ids AS (SELECT DISTINCT order_id FROM order_feed WHERE order_id <> '')
SELECT order_id, min(order_sk) AS order_sk, false AS is_new
FROM ids JOIN fact_orders USING (order_id) GROUP BY order_id
UNION ALL
SELECT order_id,
       (SELECT coalesce(max(order_sk), 0) FROM fact_orders) + row_number() OVER (ORDER BY order_id),
       true
FROM ids ANTI JOIN fact_orders USING (order_id)
"""


def build_kpi_query(run_date: str, facts: str) -> str:
    """Build the summary query. ``facts`` must have the product's ``category`` and ``is_known``."""
    return f"""
    WITH facts AS ({facts}),
    top AS (
        SELECT category, {decimal_sum()} AS revenue FROM facts WHERE is_known
        GROUP BY ALL ORDER BY revenue DESC, category LIMIT 1),
    statuses AS (SELECT status, count(*) AS n, {total()} AS revenue FROM facts GROUP BY ALL)
    SELECT DATE '{run_date}' AS run_date, count(*) AS total_orders, {total()} AS total_revenue,
           count(DISTINCT customer_sk) AS unique_customers,
           count(DISTINCT product_sk) AS unique_products,
           coalesce((SELECT coalesce(category, 'None') FROM top), 'N/A') AS top_category,
           coalesce((SELECT revenue::DOUBLE FROM top), 0) AS top_category_rev,
           (SELECT coalesce(string_agg(
                format('{{}}: {{:,}} orders (INR {{:,.2f}})', coalesce(status, 'None'), n, revenue),
                ' | ' ORDER BY n DESC, status), '') FROM statuses) AS status_breakdown
    FROM facts
    """


def _with_categories(facts: str, products: str = "FROM dim_product") -> str:
    return f"""
    SELECT f.*, category, product_id IS NOT NULL AS is_known
    FROM ({facts}) f LEFT JOIN ({products}) USING (product_sk)
    """


def _facts_until(cutoff_date: str) -> str:
    facts = f"FROM fact_orders JOIN dim_date USING (date_sk) WHERE full_date <= '{cutoff_date}'"
    return _with_categories(facts)


STORED_KPIS = build_kpi_query("2025-07-01", _with_categories("FROM fact_orders"))

RESTATED_KPIS = f"""
({build_kpi_query("2025-06-28", _facts_until("2025-06-28"))})
UNION ALL ({build_kpi_query("2025-06-29", _with_categories("FROM fact_orders"))})
UNION ALL ({build_kpi_query("2025-06-30", _facts_until("2025-06-30"))})
"""

_FACTS_AFTER_LOAD = f"""
SELECT customer_sk::VARCHAR AS customer_sk, product_sk::VARCHAR AS product_sk, total_amount, status,
       category, is_known
FROM ({_with_categories(RETAINED_FACTS, MERGED_PRODUCTS)})
UNION ALL
SELECT coalesce(customer_sk::VARCHAR, 'new ' || version_no),
       product_no, amount, status, category, true
FROM ({INSERTED_FACTS})
"""

_FEEDS_FROM_CSV = """
customer_feed AS (SELECT coalesce(COLUMNS(*), '') FROM main.customer_feed),
product_feed AS (SELECT coalesce(COLUMNS(*), '') FROM main.product_feed),
order_feed AS (SELECT coalesce(COLUMNS(*), '') FROM main.order_feed)
"""

KPIS_AFTER_CSV_LOAD = f"""
WITH {_FEEDS_FROM_CSV}
FROM ({build_kpi_query("2025-07-01", _FACTS_AFTER_LOAD)})
"""

TABLE_SIZES_AFTER_CSV_LOAD = f"""
WITH {_FEEDS_FROM_CSV}
SELECT 'gold' AS layer, table_name, rows_after AS row_count FROM ({STAR_CHANGES})
UNION ALL SELECT 'gold', 'run_summary', 1
UNION ALL SELECT 'bronze', 'raw_customers', count(*) FROM customer_feed
UNION ALL SELECT 'bronze', 'raw_products', count(*) FROM product_feed
UNION ALL SELECT 'bronze', 'raw_orders', count(*) FROM order_feed
UNION ALL SELECT 'silver', 'stg_customers', count(*) FROM ({STAGED_CUSTOMERS})
UNION ALL SELECT 'silver', 'stg_products', count(*) FROM ({STAGED_PRODUCTS})
UNION ALL SELECT 'silver', 'stg_orders', count(*) FROM ({STAGED_ORDERS})
"""

CORRECTED_MONTHS = f"""
WITH facts AS (
    SELECT date_sk // 100 AS old_month, m.order_id IS NOT NULL AS corrected,
           coalesce({date_key("order_date")}, date_sk) // 100 AS new_month,
           if(corrected, amount, total_amount) AS new_amount
    FROM fact_orders f
    LEFT JOIN ({LATEST_ORDER_MESSAGES}) m ON m.order_id = f.order_id AND order_date IS NOT NULL)
SELECT month_key, count(*) FILTER (old_month = month_key) AS rows_before,
       count(*) FILTER (new_month = month_key) AS rows_after,
       {total("if(new_month = month_key, new_amount, NULL)")} AS revenue,
       bool_or(corrected) AS rewritten
FROM (SELECT *, unnest(list_distinct([old_month, new_month])) AS month_key FROM facts)
GROUP BY month_key
"""

REFRESHED_DAILY_TOTALS = f"""
SELECT date_sk, status, count(*) AS order_count, {total()} AS revenue
FROM (
    SELECT date_sk, status, total_amount FROM fact_orders ANTI JOIN order_updates USING (order_id)
    UNION ALL
    SELECT {date_key("order_date")}, status, amount
    FROM ({LATEST_ORDER_MESSAGES}) WHERE order_date IS NOT NULL)
GROUP BY ALL
"""

REPAIRED_HISTORY = """
WITH survivors AS (
    SELECT max(customer_sk) AS customer_sk, count(DISTINCT customer_sk) - 1 AS merged_rows,
           count(order_sk) AS fact_rows
    FROM dim_customer LEFT JOIN fact_orders USING (customer_sk)
    GROUP BY customer_id, effective_start_date)
SELECT * REPLACE (lead(effective_start_date) OVER versions - 1 AS effective_end_date,
                  lead(effective_start_date) OVER versions IS NULL AS is_current)
FROM dim_customer JOIN survivors USING (customer_sk)
WINDOW versions AS (PARTITION BY customer_id ORDER BY effective_start_date)
"""

DEDUPLICATED_DIM_PRODUCT = """
WITH survivors AS (
    SELECT max(product_sk) AS product_sk, count(DISTINCT product_sk) - 1 AS merged_rows,
           count(order_sk) AS fact_rows
    FROM dim_product LEFT JOIN fact_orders USING (product_sk)
    GROUP BY product_id)
SELECT * FROM dim_product JOIN survivors USING (product_sk)
"""

MERGED_CITIES = f"""
WITH spellings AS (
    SELECT l.*, count(order_sk) AS uses
    FROM dim_location l LEFT JOIN fact_orders USING (location_sk) GROUP BY ALL),
judged AS (
    SELECT *, row_number() OVER (alike ORDER BY uses DESC, location_sk DESC) = 1 AS survives,
           count(*) OVER alike AS spellings, sum(uses) OVER alike AS facts
    FROM spellings WINDOW alike AS (PARTITION BY {normalize_text("city")}))
SELECT location_sk, city, region, country, if(survives, spellings - 1, 0) AS merged_rows,
       if(survives, facts, 0)::BIGINT AS fact_rows
FROM judged
"""

FACT_DEDUP_TOTALS = f"""
SELECT status, is_removed, count(*) AS fact_rows, {total()} AS revenue
FROM (
    SELECT *, coalesce(order_id <> '', false)
              AND order_sk < max(order_sk) OVER (PARTITION BY order_id) AS is_removed
    FROM fact_orders)
GROUP BY ALL
"""

FILLED_CALENDAR = """
SELECT * FROM dim_date
UNION ALL
SELECT date_sk, day, strftime(day, '%a'), strftime(day, '%b'), quarter(day)::INT, year(day)::INT
FROM (
    SELECT DISTINCT date_sk, try_strptime(printf('%08d', date_sk), '%Y%m%d')::DATE AS day
    FROM fact_orders ANTI JOIN dim_date USING (date_sk)
    WHERE date_sk BETWEEN 10101 AND 99991231)
WHERE day IS NOT NULL
"""

RECOVERED_FACTS = f"""
WITH known AS (
    FROM dim_customer WHERE is_current AND city IS NOT NULL
    QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id))
SELECT order_id, customer_sk, product_id, city, {date_key("order_date")} AS date_sk, quantity,
       amount AS total_amount, status
FROM ({STAGED_ORDERS})
ANTI JOIN ({STAGED_CUSTOMERS}) USING (customer_id)
ANTI JOIN ({INSERTED_FACTS}) USING (order_id)
SEMI JOIN ({MERGED_PRODUCTS}) USING (product_id)
JOIN known USING (customer_id)
WHERE order_id <> '' AND order_date IS NOT NULL
"""

PLACEHOLDERS = "UNION ALL".join(f"""
    SELECT '{name}' AS dimension, {name}_id AS natural_id, NULL::BIGINT AS surrogate_key,
           count(*) AS order_rows
    FROM order_feed ANTI JOIN dim_{name} USING ({name}_id) ANTI JOIN {name}_feed USING ({name}_id)
    WHERE {name}_id <> '' GROUP BY {name}_id
    """ for name in ("customer", "product"))

MASKED_CUSTOMERS = """
SELECT * REPLACE (
    'C' || min(customer_sk) OVER (PARTITION BY customer_id) AS customer_id,
    NULL::VARCHAR AS customer_name, NULL::VARCHAR AS email)
FROM dim_customer
"""
