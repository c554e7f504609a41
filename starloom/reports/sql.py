"""Reference DuckDB SQL for the exact (non-approximate) reports, run against the snapshot tables."""

from starloom.functions.sql import decimal_sum, total

WIDE_ORDERS = """
SELECT order_sk, order_id, quantity, total_amount, status, customer_id, customer_name, is_current,
       product_id, product_name, category, full_date, day_of_week, month_name, quarter, year,
       dim_location.city, country
FROM fact_orders
JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk)
JOIN dim_date USING (date_sk) JOIN dim_location USING (location_sk)
"""

STATUS_RANKING = f"""
SELECT status, count(*) AS order_count, {total()} AS revenue,
       row_number() OVER (ORDER BY order_count DESC, status)::INT AS position
FROM fact_orders GROUP BY status
"""

CATEGORY_RANKING = f"""
SELECT category, count(*) AS order_count, {total()} AS revenue,
       row_number() OVER (ORDER BY revenue DESC, category)::INT AS position
FROM fact_orders JOIN dim_product USING (product_sk) GROUP BY category
"""

REVENUE_CUBE = f"""
WITH described AS (
    SELECT *, year || '-Q' || quarter AS period
    FROM fact_orders JOIN dim_date USING (date_sk) JOIN dim_product USING (product_sk)
    JOIN dim_location USING (location_sk))
SELECT grouping(period, category, city)::INT AS level, period, category, city,
       count(*) AS order_count, count(DISTINCT customer_sk) AS unique_customers,
       {total()} AS revenue
FROM described GROUP BY CUBE (period, category, city) HAVING count(*) > 0
"""

DAILY_SERIES = f"""
WITH dated AS (FROM fact_orders JOIN dim_date USING (date_sk)),
calendar AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
               AS full_date
    FROM dated),
days AS (
    SELECT full_date, count(order_sk) AS order_count, {decimal_sum()} AS amount
    FROM calendar LEFT JOIN dated USING (full_date) GROUP BY full_date)
SELECT full_date, monthname(full_date) AS month_name, order_count, amount::DOUBLE AS revenue,
       sum(amount) OVER (ORDER BY full_date ROWS 6 PRECEDING)::DOUBLE AS revenue_7d,
       sum(amount) OVER (ORDER BY full_date)::DOUBLE AS revenue_to_date
FROM days
"""

REVENUE_ANOMALIES = f"""
WITH dated AS (
    SELECT *, try_strptime(date_sk::VARCHAR, '%Y%m%d')::DATE AS full_date
    FROM fact_orders WHERE date_sk BETWEEN 10000000 AND 20250630),
calendar AS (
    SELECT unnest(generate_series(min(full_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE
               AS full_date
    FROM dated),
series AS (
    SELECT full_date, count(order_sk) AS order_count, {total()} AS revenue
    FROM calendar LEFT JOIN dated USING (full_date) GROUP BY full_date)
SELECT day.full_date, day.order_count, day.revenue, median(earlier.revenue) AS usual_revenue,
       CASE WHEN day.revenue > usual_revenue * 1.5 THEN 'spike'
            WHEN day.revenue < usual_revenue / 1.5 THEN 'drop' END AS alert
FROM series day JOIN series earlier ON day.full_date - earlier.full_date IN (7, 14, 21, 28, 35)
GROUP BY day.full_date, day.order_count, day.revenue
HAVING count(*) = 5 AND usual_revenue > 0 AND alert IS NOT NULL
"""

CATEGORY_GROWTH = f"""
WITH monthly AS (
    SELECT category, date_trunc('month', full_date)::DATE AS month_start, {total()} AS revenue
    FROM fact_orders JOIN dim_date USING (date_sk) JOIN dim_product USING (product_sk) GROUP BY ALL)
SELECT m.*, m.revenue / nullif(p.revenue, 0) AS month_ratio,
       m.revenue / nullif(y.revenue, 0) AS year_ratio
FROM monthly m
LEFT JOIN monthly p
  ON p.category IS NOT DISTINCT FROM m.category AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y
  ON y.category IS NOT DISTINCT FROM m.category AND y.month_start = m.month_start - INTERVAL 1 YEAR
"""

CITY_SCORECARD = f"""
SELECT l.city, count(*) FILTER (status = 'completed') AS completed_orders,
       count(*) FILTER (status = 'pending') AS pending_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       count(order_sk) - completed_orders - pending_orders - cancelled_orders AS other_orders,
       {total()} AS revenue, count(DISTINCT customer_id) AS customer_count,
       (SELECT category FROM fact_orders f JOIN dim_product USING (product_sk)
        WHERE f.location_sk = l.location_sk AND category IS NOT NULL
        GROUP BY category ORDER BY {decimal_sum("f.total_amount")} DESC, category LIMIT 1
       ) AS top_category
FROM dim_location l
LEFT JOIN fact_orders USING (location_sk) LEFT JOIN dim_customer USING (customer_sk)
GROUP BY l.city, l.location_sk
"""

BEST_SELLERS = f"""
WITH sold AS (
    SELECT category, product_sk, product_id, product_name,
           coalesce(sum(quantity), 0)::BIGINT AS units, {total()} AS revenue
    FROM fact_orders JOIN dim_product USING (product_sk) GROUP BY ALL)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_sk)::INT AS position,
       product_sk, product_id, product_name, units, revenue
FROM sold QUALIFY position <= 10
"""

ABC_CLASSES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER falling AS position, sum(amount) OVER falling AS running,
           sum(amount) OVER () AS everything
    FROM (SELECT product_sk, {decimal_sum()} AS amount FROM fact_orders GROUP BY ALL)
    WHERE amount > 0 WINDOW falling AS (ORDER BY amount DESC, product_sk))
SELECT product_sk, amount::DOUBLE AS revenue, position, running / everything AS cumulative_share,
       CASE WHEN (running - amount) * 100 < everything * 80 THEN 'A'
            WHEN (running - amount) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

PAIR_AFFINITY = """
WITH bought AS (
    SELECT DISTINCT customer_id, date_sk, product_id
    FROM fact_orders JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk)),
items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
           (SELECT count(DISTINCT (customer_id, date_sk)) FROM bought) AS n
    FROM bought)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       pair_baskets * a.n / (baskets_a * baskets_b) AS lift
FROM items a JOIN items b USING (customer_id, date_sk) WHERE a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b, a.n
HAVING pair_baskets >= 2 AND pair_baskets * 10000 >= a.n
"""

CUSTOMER_MEASURES = f"""
SELECT customer_id, min(full_date) AS first_order_date,
       (DATE '2025-07-01' - max(full_date))::INT AS recency_days, count(*) AS order_count,
       {total()} AS revenue
FROM fact_orders JOIN dim_customer USING (customer_sk) JOIN dim_date USING (date_sk)
GROUP BY customer_id
"""

CUSTOMER_SCORES = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS value_score
FROM ({CUSTOMER_MEASURES})
"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT *, date_trunc('month', min(full_date) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM fact_orders JOIN dim_customer USING (customer_sk) JOIN dim_date USING (date_sk)),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention, {total()} AS revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMERS_AT_QUARTER_ENDS = """
SELECT as_of_date, customer_id, customer_sk, customer_name, email, city
FROM unnest(['2024-03-31', '2024-06-30', '2024-09-30',
             '2024-12-31', '2025-03-31', '2025-06-30']::DATE[])
     AS days(as_of_date)
JOIN dim_customer
  ON as_of_date BETWEEN effective_start_date AND coalesce(effective_end_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY as_of_date, customer_id ORDER BY effective_start_date DESC, customer_sk DESC) = 1
"""

CITY_MOVES = """
WITH steps AS (
    SELECT *, lag(city) OVER (
        PARTITION BY customer_id ORDER BY effective_start_date, customer_sk) AS from_city
    FROM dim_customer WHERE city <> '')
SELECT from_city, city AS to_city, count(*) AS move_count,
       count(DISTINCT customer_id) AS customer_count, max(effective_start_date) AS last_move_date
FROM steps WHERE from_city <> city GROUP BY ALL
"""

FACTS_WITH_VALID_VERSION = """
SELECT order_sk, f.customer_sk AS loaded_sk, v.customer_sk AS valid_sk, v.city AS valid_city,
       CASE WHEN c.customer_id IS NULL OR full_date IS NULL THEN 'unresolved'
            WHEN valid_sk IS NULL THEN 'no_version'
            WHEN valid_sk = loaded_sk THEN 'same' ELSE 'rebound' END AS outcome
FROM fact_orders f
LEFT JOIN dim_customer c USING (customer_sk)
LEFT JOIN dim_date USING (date_sk)
LEFT JOIN dim_customer v ON v.customer_id = c.customer_id
 AND full_date BETWEEN v.effective_start_date AND coalesce(v.effective_end_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY order_sk ORDER BY v.effective_start_date DESC, v.customer_sk DESC) = 1
"""
