"""DuckDB reference SQL for the data quality checks, run against the snapshot's tables."""

from starloom.functions.sql import (
    as_date,
    as_double,
    as_int,
    date_key,
    normalize_text,
    total,
    to_utc,
    utc_day,
)
from starloom.plans.sql import (
    DEDUPLICATED_PRODUCTS,
    FEED_COLUMNS,
    INITIAL_FACTS,
    INSERTED_FACTS,
    JSON_OBJECTS,
    LATEST_ORDER_MESSAGES,
    LOADED_FACTS,
    STAGED_CUSTOMERS,
    STAGED_ORDERS,
    TYPED_ORDERS,
)

DELIVERY_COMPLETENESS = """
WITH files AS (
    SELECT *, coalesce(
        content <> '' AND source_file IN ('customers.csv', 'products.csv', 'orders.csv'), false
    ) AS usable
    FROM csv_files)
SELECT delivery_id,
       count(*) FILTER (usable AND source_file = 'customers.csv') AS customer_files,
       count(*) FILTER (usable AND source_file = 'products.csv') AS product_files,
       count(*) FILTER (usable AND source_file = 'orders.csv') AS order_files,
       count(*) FILTER (NOT usable) AS other_files,
       count(*) FILTER (usable) - count(DISTINCT (source_file, content)) FILTER (usable)
           AS repeated_files,
       CASE WHEN customer_files = 0 THEN 'customers.csv' WHEN product_files = 0 THEN 'products.csv'
            WHEN order_files = 0 THEN 'orders.csv' END AS first_missing,
       first_missing IS NULL AS is_ready
FROM files GROUP BY delivery_id
"""

KEY_VIOLATIONS = "UNION ALL".join(f"""
    SELECT '{entity}_feed' AS table_name, {entity}_id AS key_value, count(*) AS row_count,
           count(DISTINCT feed) AS variant_count,
           CASE WHEN coalesce(key_value, '') = '' THEN 'missing'
                WHEN variant_count > 1 THEN 'conflict' ELSE 'copy' END AS problem
    FROM {entity}_feed feed GROUP BY key_value HAVING problem = 'missing' OR row_count > 1
    """ for entity in ("customer", "product", "order"))

UNPARSEABLE_VALUES = "UNION ALL".join(
    f"""
    SELECT '{entity}s.csv' AS source_file, '{column}' AS column_name, {column} AS raw_value,
           count(*) AS row_count
    FROM {entity}_feed WHERE {column} IS NOT NULL AND {cast_fn(column)} IS NULL GROUP BY raw_value
    """
    for entity, column, cast_fn in (
        ("customer", "signup_date", as_date),
        ("product", "price", as_double),
        ("order", "order_date", as_date),
        ("order", "quantity", as_int),
        ("order", "amount", as_double),
    )
)

COLUMN_PROFILE = "UNION ALL".join(f"""
    SELECT '{feed}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(*) FILTER ({column} = '') AS empty_count,
           count(DISTINCT {column}) AS distinct_count, max(length({column}))::INT AS max_length,
           first({column} ORDER BY copies DESC, {column}) AS top_value,
           coalesce(max(copies), 0) AS top_count
    FROM (SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS copies FROM {feed})
    """ for (_, feed), columns in FEED_COLUMNS.items() for column in columns.split())

RULE_VIOLATIONS = f"""
SELECT order_id, 'quantity' AS column_name, quantity AS raw_value FROM order_feed
WHERE ({as_int("quantity")} BETWEEN 1 AND 5) IS NOT TRUE
UNION ALL
SELECT order_id, 'status', status FROM order_feed
WHERE (status IN ('completed', 'pending', 'cancelled')) IS NOT TRUE
UNION ALL
SELECT order_id, 'order_date', order_date FROM order_feed
WHERE ({as_date("order_date")} BETWEEN '2024-07-01' AND '2025-07-01') IS NOT TRUE
UNION ALL
SELECT order_id, 'amount', amount FROM order_feed o
WHERE {as_double("amount")} IS NULL OR 0.005 < (
    SELECT min(abs({as_double("amount")} - {as_int("quantity")} * {as_double("price")}))
    FROM product_feed p WHERE p.product_id = o.product_id AND p.product_id <> '')
"""

_EXPECTED_FIELDS = " OR ".join(
    f"(source_file = '{file}' AND field_name IN {tuple(columns.split())})"
    for (file, _), columns in FEED_COLUMNS.items()
)

SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS records FROM ({JSON_OBJECTS}))
SELECT source_file, entry.key AS field_name,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       count(*) AS record_count, count(*) / max(records) AS share,
       min({to_utc("landed_at")}) AS first_seen, max({to_utc("landed_at")}) AS last_seen,
       json_type = 'string' AND ({_EXPECTED_FIELDS}) AS is_expected
FROM objects, json_each(document) entry GROUP BY source_file, field_name, json_type
"""

CUSTOMER_CHANGES = """
WITH delivered AS (
    SELECT customer_id, count(*) AS feed_rows, count(DISTINCT (name, email, city)) AS variants,
           max(name) AS name, max(email) AS email, max(city) AS city
    FROM customer_feed GROUP BY customer_id),
known AS (
    FROM dim_customer WHERE is_current
    QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id))
SELECT customer_id, customer_sk AS current_sk, coalesce(f.feed_rows, 0) AS feed_rows,
       CASE WHEN variants IS NULL THEN 'absent' WHEN variants > 1 THEN 'conflicting'
            WHEN customer_sk IS NULL THEN 'new'
            WHEN f.email <> d.email OR f.city <> d.city THEN 'changed'
            WHEN (f.email IS NULL) <> (d.email IS NULL) OR (f.city IS NULL) <> (d.city IS NULL)
                THEN 'null_change'
            WHEN name IS DISTINCT FROM customer_name THEN 'name_only' ELSE 'unchanged' END AS kind
FROM delivered f FULL JOIN known d USING (customer_id) WHERE customer_id <> ''
"""

ORDER_CHANGES = f"""
WITH delivered AS (
    SELECT order_id, count(*) AS n, list_sort(list(DISTINCT status)) AS statuses,
           list_sort(list(DISTINCT ({date_key("order_date")}, quantity, amount, status)))
               AS variants
    FROM ({TYPED_ORDERS}) WHERE order_id <> '' GROUP BY order_id),
loaded AS (
    SELECT order_id, count(*) AS n, list_sort(list(DISTINCT status)) AS statuses,
           list_sort(list(DISTINCT (date_sk, quantity, total_amount, status))) AS variants
    FROM fact_orders GROUP BY order_id)
SELECT order_id, d.n AS feed_rows, coalesce(f.n, 0) AS fact_rows,
       CASE WHEN f.n IS NULL THEN 'new'
            WHEN d.variants IS DISTINCT FROM f.variants THEN 'changed' ELSE 'unchanged' END AS kind,
       if(f.n IS NULL, NULL, d.statuses IS DISTINCT FROM f.statuses) AS status_changed
FROM delivered d LEFT JOIN loaded f USING (order_id)
"""

CUSTOMER_VIOLATIONS = "UNION ALL".join(
    f"""
    SELECT customer_id, '{column}' AS column_name, {column} AS raw_value
    FROM customer_feed WHERE ({rule}) IS NOT TRUE
    """
    for column, rule in {
        "customer_id": "customer_id <> ''",
        "name": "trim(name, ' ') <> ''",
        "email": r"regexp_full_match(email, '[^@\s\v]+@[^@.\s\v]+(\.[^@.\s\v]+)+')",
        "city": "city <> '' AND city = trim(city, ' ')",
        "signup_date": f"{as_date('signup_date')} <= DATE '2025-07-01'",
    }.items()
)

PRODUCT_VIOLATIONS = "UNION ALL".join(
    f"""
    SELECT product_id, '{column}' AS column_name, {column} AS raw_value
    FROM product_feed WHERE ({rule}) IS NOT TRUE
    """
    for column, rule in {
        "product_id": "regexp_full_match(product_id, 'P[0-9]{4,}')",
        "product_name": "trim(product_name, ' ') <> ''",
        "category": "category <> '' AND category = trim(category, ' ')",
        "price": f"{as_double('price')} BETWEEN 99 AND 9999",
    }.items()
)

ORDER_DISTRIBUTION_DRIFT = f"""
WITH orders AS (
    SELECT true AS delivered, status, quantity, amount FROM ({TYPED_ORDERS})
    UNION ALL SELECT false, status, quantity, total_amount FROM fact_orders),
measured AS (
    SELECT delivered, 'status' AS measure, status AS value FROM orders
    UNION ALL SELECT delivered, 'quantity', quantity::VARCHAR FROM orders
    UNION ALL SELECT delivered, 'amount',
        CASE WHEN amount >= 50000 THEN 'from 50000' WHEN amount >= 10000 THEN 'under 50000'
             WHEN amount >= 1000 THEN 'under 10000' WHEN amount >= 100 THEN 'under 1000'
             WHEN amount >= 0 THEN 'under 100' WHEN amount < 0 THEN 'under 0' END
    FROM orders)
SELECT measure, value,
       count(*) FILTER (delivered) AS delivered_rows,
       count(*) FILTER (NOT delivered) AS loaded_rows,
       delivered_rows / nullif((SELECT count(*) FROM order_feed), 0) AS delivered_share,
       loaded_rows / nullif((SELECT count(*) FROM fact_orders), 0) AS loaded_share,
       delivered_rows / nullif((SELECT count(*) FROM order_feed), 0)
           - loaded_rows / nullif((SELECT count(*) FROM fact_orders), 0) AS shift
FROM measured GROUP BY measure, value
"""

PRODUCT_CHANGES = f"""
WITH stored AS (
    FROM dim_product QUALIFY product_sk = max(product_sk) OVER (PARTITION BY product_id)),
compared AS (
    SELECT product_id, d.product_id IS NULL AS is_new, f.product_id IS NULL AS is_absent,
           NOT (is_new OR is_absent) AS is_both,
           is_both AND f.product_name IS DISTINCT FROM d.product_name AS is_renamed,
           is_both AND f.category IS DISTINCT FROM d.category AS is_refiled,
           is_both AND f.price IS DISTINCT FROM d.price AS is_repriced,
           f.price / nullif(d.price, 0) AS price_ratio
    FROM ({DEDUPLICATED_PRODUCTS}) f FULL JOIN stored d USING (product_id))
SELECT product_id,
       CASE WHEN is_new THEN 'new' WHEN is_absent THEN 'absent'
            WHEN is_renamed OR is_refiled OR is_repriced THEN 'changed'
            ELSE 'unchanged' END AS kind,
       is_renamed, is_refiled, is_repriced, price_ratio
FROM compared
"""

CATEGORY_CHANGES = f"""
SELECT d.category AS old_category, f.category AS new_category,
       count(DISTINCT product_sk) AS product_count, count(order_sk) AS order_count,
       {total()} AS revenue
FROM dim_product d
JOIN ({DEDUPLICATED_PRODUCTS}) f USING (product_id)
LEFT JOIN fact_orders USING (product_sk)
WHERE d.category IS DISTINCT FROM f.category GROUP BY ALL
"""

REJECTED_ORDERS = f"""
WITH judged AS (
    SELECT *, unnest([
        if(order_date IS NULL, 'no_date', NULL),
        (SELECT CASE WHEN count(*) = 0 THEN 'unknown_customer'
                     WHEN count(city) = 0 THEN 'no_city' END
         FROM customer_feed c WHERE c.customer_id = o.customer_id AND c.customer_id <> ''),
        if(product_id IN (SELECT product_id FROM dim_product
                          UNION SELECT product_id FROM product_feed WHERE product_id <> ''),
           NULL, 'unknown_product')
    ]) AS reason
    FROM ({STAGED_ORDERS}) o)
SELECT *, EXISTS (FROM fact_orders f WHERE f.order_id = judged.order_id) AS deletes_old_fact
FROM judged WHERE reason IS NOT NULL
"""

LAYER_COUNTS = "UNION ALL".join(
    f"""
    SELECT *, actual_rows - expected_rows AS difference, actual_rows = expected_rows AS is_equal
    FROM (SELECT '{check_name}' AS check_name, (SELECT count(*) FROM {feed}) AS expected_rows,
                 count(*) AS actual_rows
          FROM ({layer_query}))
    """
    for check_name, feed, layer_query in (
        ("raw_customers", "customer_feed", "FROM customer_feed"),
        ("stg_customers", "customer_feed", STAGED_CUSTOMERS),
        ("dim_customer", "customer_feed", STAGED_CUSTOMERS),
        ("raw_products", "product_feed", "FROM product_feed"),
        ("stg_products", "product_feed", "FROM product_feed"),
        ("dim_product", "product_feed", DEDUPLICATED_PRODUCTS),
        ("raw_orders", "order_feed", "FROM order_feed"),
        ("stg_orders", "order_feed", STAGED_ORDERS),
        ("fact_orders", "order_feed", INITIAL_FACTS),
    )
)

_STAGES = "UNION ALL".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS row_count, {total(amount_column)} AS amount FROM ({stage_query})
    """
    for stage, amount_column, stage_query in (
        ("delivered", "amount", TYPED_ORDERS),
        ("duplicate", "amount", f"({TYPED_ORDERS}) EXCEPT ALL ({STAGED_ORDERS})"),
        ("rejected", "amount", f"({STAGED_ORDERS}) EXCEPT FROM inserted"),
        (
            "multiplied",
            "amount",
            "FROM inserted EXCEPT ALL SELECT DISTINCT * FROM inserted",
        ),
        ("inserted", "amount", "FROM inserted"),
        ("before", "total_amount", "FROM fact_orders"),
        (
            "deleted",
            "total_amount",
            "FROM fact_orders SEMI JOIN order_feed USING (order_id)",
        ),
        ("after", "total_amount", LOADED_FACTS),
    )
)

RECONCILIATION = f"""
WITH inserted AS (
    SELECT order_id, customer_id, product_id, order_date, quantity, amount, status
    FROM ({INSERTED_FACTS}))
{_STAGES}
"""

HISTORY_VIOLATIONS = """
WITH counted AS (
    SELECT *, count(*) FILTER (is_current) OVER (PARTITION BY customer_id) AS current_rows
    FROM dim_customer),
following AS (
    SELECT *, lag(effective_end_date) OVER versions AS previous_end
    FROM dim_customer WHERE (effective_end_date < effective_start_date) IS NOT TRUE
    WINDOW versions AS (PARTITION BY customer_id ORDER BY effective_start_date, customer_sk)
    QUALIFY row_number() OVER versions > 1),
offences AS (
    SELECT customer_id, 'many_current' AS rule FROM counted WHERE is_current AND current_rows > 1
    UNION ALL SELECT customer_id, 'no_current' FROM counted WHERE current_rows = 0
    UNION ALL SELECT customer_id, 'null_flag' FROM counted WHERE is_current IS NULL
    UNION ALL SELECT customer_id, 'flag_conflict' FROM counted
        WHERE (is_current AND effective_end_date IS NOT NULL)
           OR (NOT is_current AND effective_end_date IS NULL)
    UNION ALL SELECT customer_id, 'ends_before_start' FROM counted
        WHERE effective_end_date < effective_start_date
    UNION ALL SELECT customer_id, 'overlap' FROM following
        WHERE previous_end IS NULL OR previous_end >= effective_start_date
    UNION ALL SELECT customer_id, 'gap' FROM following
        WHERE previous_end + 1 < effective_start_date)
SELECT customer_id, rule, count(*) AS row_count FROM offences GROUP BY ALL
"""

FACT_VIOLATIONS = """
FROM (
    SELECT order_sk, order_id,
           customer_sk NOT IN (SELECT customer_sk FROM dim_customer) AS missing_customer,
           product_sk NOT IN (SELECT product_sk FROM dim_product) AS missing_product,
           date_sk NOT IN (SELECT date_sk FROM dim_date) AS missing_date,
           location_sk NOT IN (SELECT location_sk FROM dim_location) AS missing_location,
           coalesce(order_id, '') = '' AS missing_order_id,
           NOT missing_order_id AND count(*) OVER (PARTITION BY order_id) > 1 AS repeated_order_id
    FROM fact_orders)
WHERE missing_customer OR missing_product OR missing_date OR missing_location
   OR missing_order_id OR repeated_order_id
"""

PRICE_OUTLIERS = """
WITH priced AS (
    SELECT order_sk, product_sk, total_amount / quantity AS unit_price
    FROM fact_orders WHERE total_amount IS NOT NULL AND quantity > 0),
medians AS (
    SELECT product_sk, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_sk HAVING count(*) >= 5)
SELECT order_sk, product_sk, unit_price, median_price FROM priced JOIN medians USING (product_sk)
WHERE median_price > 0 AND (unit_price > median_price * 3 OR unit_price < median_price / 3)
"""

ORDER_LIFECYCLES = f"""
WITH steps AS (
    SELECT *, row_number() OVER sent > 1
              AND status IS DISTINCT FROM lag(status) OVER sent AS changes
    FROM (SELECT DISTINCT * FROM order_updates)
    WINDOW sent AS (PARTITION BY order_id ORDER BY sent_at, update_id))
SELECT order_id, count(*) AS message_count, min({to_utc("s.sent_at")}) AS first_sent_at,
       l.status AS final_status, l.amount AS final_amount,
       count(*) FILTER (changes) AS status_changes,
       min({to_utc("s.sent_at")}) FILTER (s.status IN ('completed', 'cancelled')) AS closed_at,
       (epoch_us(closed_at) - epoch_us(first_sent_at)) // 1000000 AS seconds_to_close
FROM steps s JOIN ({LATEST_ORDER_MESSAGES}) l USING (order_id)
GROUP BY order_id, final_status, final_amount
"""

STATUS_TRANSITIONS = f"""
WITH changes AS (
    SELECT order_id, sent_at, lag(status) OVER sent AS from_status, status AS to_status
    FROM (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL)
    WINDOW sent AS (PARTITION BY order_id ORDER BY sent_at, update_id)
    QUALIFY row_number() OVER sent > 1 AND from_status IS DISTINCT FROM to_status)
SELECT from_status, to_status, count(*) AS change_count, count(DISTINCT order_id) AS order_count,
       max({to_utc("sent_at")}) AS last_seen,
       (from_status IN ('completed', 'cancelled')) IS TRUE
           AND (to_status IN ('completed', 'cancelled')) IS NOT TRUE AS is_reopening
FROM changes GROUP BY from_status, to_status
"""

LOG_LATENESS = f"""
WITH judged AS (
    SELECT *, {utc_day("sent_at")} AS sent_day, EXISTS (
        FROM order_updates e
        WHERE e.order_id = m.order_id AND e.update_id < m.update_id AND e.sent_at > m.sent_at
    ) AS overtaken
    FROM order_updates m)
SELECT sent_day, count(DISTINCT update_id) AS message_count,
       count(*) - message_count AS repeat_count,
       count(DISTINCT update_id) FILTER (overtaken) AS out_of_order_count,
       count(DISTINCT update_id) FILTER (order_date < sent_day) AS backdated_count,
       max(sent_day - order_date)::INT AS max_age_days
FROM judged GROUP BY sent_day
"""

# DuckDB's levenshtein counts bytes, so single-edit matching is implemented on code points instead.
NEAR_DUPLICATES = f"""
WITH people AS (
    SELECT DISTINCT customer_id, {normalize_text("city")} AS place, {normalize_text("name")} AS called
    FROM customer_feed WHERE customer_id <> '' AND place <> '' AND called <> ''),
patterns AS (
    SELECT *, substr(called, 1, cut) AS head, substr(called, cut + 1 + unnest([0, 1])) AS tail
    FROM (SELECT *, unnest(range(length(called) + 1)) AS cut FROM people))
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
       min((a.called <> b.called)::INT) AS edits
FROM patterns a JOIN patterns b USING (place, head, tail)
WHERE a.customer_id < b.customer_id GROUP BY ALL
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (SELECT DISTINCT customer_id, {normalize_text("email")} AS address FROM dim_customer),
reach(customer_id, member) AS (
    SELECT customer_id, customer_id FROM dim_customer
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN uses a ON a.customer_id = member JOIN uses b USING (address)
    WHERE address <> '')
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
"""
