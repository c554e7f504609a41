"""DuckDB reference SQL for the output of the streaming jobs after all input is processed.

New surrogate keys may be any unused values, so the queries return null for them.
"""

from starloom.functions.sql import date_key, total, to_utc, utc_day
from starloom.plans.sql import CLASSIFIED_JSON, LATEST_ORDER_MESSAGES

LANDINGS_PER_DAY = f"""
SELECT source_file, {utc_day("landed_at")} AS landed_day,
       count(*) FILTER (outcome = 'landed') AS landed_count,
       count(*) FILTER (outcome <> 'landed') AS quarantined_count
FROM ({CLASSIFIED_JSON}) GROUP BY ALL
"""

LATEST_PRODUCTS = """
FROM dim_product QUALIFY product_sk = max(product_sk) OVER (PARTITION BY product_id)
"""

UPSERTED_FACTS = f"""
SELECT * FROM fact_orders ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT NULL, order_id, customer_sk, product_sk, {date_key("order_date")}, location_sk, quantity,
       amount, status
FROM ({LATEST_ORDER_MESSAGES})
JOIN (FROM dim_customer WHERE is_current
      QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id)) USING (customer_id)
JOIN dim_location USING (city)
JOIN ({LATEST_PRODUCTS}) USING (product_id)
WHERE order_date IS NOT NULL
"""

STATUS_TOTALS = f"""
SELECT status, count(*) AS order_count, {total("amount")} AS revenue
FROM ({LATEST_ORDER_MESSAGES}) GROUP BY status
"""

HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', {to_utc("sent_at")}) AS hour_start, category, count(*) AS message_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count,
       {total("if(status = 'completed', amount, NULL)")} AS completed_amount
FROM (SELECT DISTINCT * FROM order_updates) LEFT JOIN ({LATEST_PRODUCTS}) USING (product_id)
GROUP BY ALL
"""

AWAITING_ORDERS = """
SELECT o.update_id, order_id, o.customer_id, c.update_id AS customer_update_id, city,
       floor((epoch_us(c.sent_at) - epoch_us(o.sent_at)) / 1000000)::BIGINT AS wait_seconds
FROM (FROM order_updates ANTI JOIN dim_customer USING (customer_id) WHERE customer_id <> '') o
LEFT JOIN customer_updates c
  ON c.customer_id = o.customer_id AND abs(epoch_us(c.sent_at) - epoch_us(o.sent_at)) <= 3600000000
QUALIFY row_number() OVER (PARTITION BY o.update_id ORDER BY c.sent_at, c.update_id) = 1
"""

OVERDUE_ORDERS = f"""
SELECT order_id, min({to_utc("sent_at")}) FILTER (status = 'pending') AS pending_since,
       pending_since + INTERVAL 24 HOURS AS deadline,
       min({to_utc("sent_at")}) FILTER (status IN ('completed', 'cancelled')) AS closed_at
FROM order_updates WHERE order_id IS NOT NULL GROUP BY order_id
HAVING (closed_at <= deadline) IS NOT TRUE
   AND deadline < (SELECT max({to_utc("sent_at")}) FROM order_updates)
"""
