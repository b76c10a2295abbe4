"""DuckDB SQL queries for the sales reports."""

from tillstream.reports.archive_sql import CURRENT_CUSTOMERS, VALID_ORDERS

REGION_DAYS = f"""(
    SELECT store_region, unnest((
        SELECT generate_series(min(order_timestamp)::DATE, max(order_timestamp)::DATE, INTERVAL 1 DAY)
        FROM {VALID_ORDERS}))::DATE AS day
    FROM (SELECT DISTINCT store_region FROM {VALID_ORDERS})
)"""

DAILY_ORDERS_TREND = f"""
WITH counts AS (
    SELECT day AS order_date, d.store_region, count(o.order_timestamp) AS order_count
    FROM {REGION_DAYS} d LEFT JOIN {VALID_ORDERS} o
        ON o.order_timestamp::DATE = d.day AND o.store_region IS NOT DISTINCT FROM d.store_region
    GROUP BY day, d.store_region
)
SELECT *, avg(order_count) OVER (days ROWS 6 PRECEDING) AS mean_7d,
    (sum(order_count) OVER days)::BIGINT AS running_total,
    order_count - lag(order_count, 7) OVER days AS change_on_week
FROM counts WINDOW days AS (PARTITION BY store_region ORDER BY order_date)
"""

RESTATED_DAILY_COUNTS = f"""
WITH counts AS (
    SELECT wave, order_timestamp::DATE AS order_date, store_region, count(*) AS added
    FROM {VALID_ORDERS} GROUP BY ALL
), totals AS (
    SELECT *, (sum(added) OVER (PARTITION BY order_date, store_region ORDER BY wave))::BIGINT AS total
    FROM counts
)
SELECT wave, order_date, store_region, total - added AS orders_before, total AS orders_after,
    total > added AS restated
FROM totals
"""

TOP_CUSTOMERS_BY_REGION = f"""
WITH ranked AS (
    SELECT store_region,
        (row_number() OVER (PARTITION BY store_region ORDER BY count(*) DESC, customer_id))::INT AS rank_no,
        customer_id, count(*) AS order_count
    FROM {VALID_ORDERS} GROUP BY store_region, customer_id
)
SELECT ranked.*, name FROM ranked LEFT JOIN {CURRENT_CUSTOMERS} USING (customer_id) WHERE rank_no <= 10
"""

ORDERS_BY_CUSTOMER_LOCATION = f"""
WITH located AS (
    SELECT customer_id, state, city FROM {VALID_ORDERS} LEFT JOIN {CURRENT_CUSTOMERS} USING (customer_id)
)
SELECT level, state, city, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT 'city' AS level, * FROM located
    UNION ALL SELECT 'state', customer_id, state, NULL FROM located
    UNION ALL SELECT 'total', customer_id, NULL, NULL FROM located
) GROUP BY level, state, city
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT customer_id, date_trunc('week', order_timestamp)::DATE AS week,
        min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM {VALID_ORDERS}
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

EXACT_ACTIVE_CUSTOMERS = f"""
SELECT ['month_region', 'month', 'region', 'total'][grouping(order_month, store_region) + 1] AS level,
    order_month, store_region, count(*) AS order_count, count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', order_timestamp)::DATE AS order_month FROM {VALID_ORDERS})
GROUP BY CUBE (order_month, store_region) HAVING count(*) > 0
"""
