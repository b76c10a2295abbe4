"""DuckDB reference queries for the audit reports."""

from tillstream.reports.archive_sql import (
    CUTOFF,
    TYPED_ORDERS,
    VALID_ORDERS,
    parse_timestamp_sql,
)

FILE_LINEAGE_AUDIT = f"""
SELECT wave, landing_file, count(*) AS rows_read, count(*) FILTER (kept) AS rows_kept,
    count(*) FILTER (kept IS NOT TRUE) AS rows_dropped,
    min(order_timestamp) FILTER (kept) AS first_order_at, max(order_timestamp) FILTER (kept) AS last_order_at,
    count(*) FILTER (resent) AS resent_rows
FROM (
    SELECT *, order_timestamp > {CUTOFF} AS kept,
        order_id IS NOT NULL AND landed_at > min(landed_at) OVER (PARTITION BY order_id) AS resent
    FROM {TYPED_ORDERS}
) GROUP BY wave, landing_file
"""

ORPHAN_KEYS = f"""
WITH valid AS {VALID_ORDERS}
SELECT 'event_without_order' AS kind, order_id AS orphan_id, count(*) AS row_count FROM status_feed s
WHERE NOT EXISTS (FROM valid o WHERE o.order_id = s.order_id) GROUP BY order_id
UNION ALL
SELECT 'order_without_event', order_id, count(*) FROM valid o
WHERE NOT EXISTS (FROM status_feed s WHERE o.order_id = s.order_id) GROUP BY order_id
UNION ALL
SELECT 'order_without_customer', customer_id, count(*) FROM valid o
WHERE NOT EXISTS (FROM customer_feed c WHERE o.customer_id = c.customer_id) GROUP BY customer_id
"""

DUPLICATE_ORDERS = f"""
SELECT order_id, count(*) AS copies,
    count(DISTINCT (order_timestamp, customer_id, store_region, notifications)) AS variants,
    count(DISTINCT wave) AS waves,
    (count(*) - 1) * (SELECT count(*) FROM status_feed s WHERE s.order_id = o.order_id) AS extra_joined_rows
FROM {VALID_ORDERS} o WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

FEED_LATENESS = f"""
WITH times AS (
    SELECT 'orders' AS feed, epoch_us(order_timestamp) AS micros, landed_at FROM {TYPED_ORDERS}
    UNION ALL SELECT 'status', epoch_us({parse_timestamp_sql("status_timestamp")}), landed_at FROM status_feed
    UNION ALL SELECT 'customers', change_epoch * 1000000, landed_at FROM customer_feed
), delays AS (
    SELECT feed, (epoch_us(landed_at) - micros) // 86400000000 AS delay_days FROM times
)
SELECT feed, delay_days, count(*) AS row_count, max(share) FILTER (delay_days IS NOT NULL) AS share_landed
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY feed, delay_days IS NULL ORDER BY delay_days) AS share
    FROM delays
) GROUP BY feed, delay_days
"""

REGION_SPELLINGS = f"""
SELECT store_region, first(store_region) OVER (
        PARTITION BY strip_accents(lower(trim(store_region))) ORDER BY count(*) DESC, store_region
    ) AS usual_spelling, count(*) AS order_count
FROM {VALID_ORDERS} GROUP BY store_region QUALIFY store_region <> usual_spelling
"""

EXACT_ID_COUNTS = """
SELECT feed, id, count(*) AS row_count, (sum(count(*)) OVER (PARTITION BY feed))::BIGINT AS feed_rows
FROM (
    SELECT 'orders' AS feed, customer_id AS id FROM order_feed
    UNION ALL SELECT 'status', order_id FROM status_feed
    UNION ALL SELECT 'customers', customer_id FROM customer_feed
) WHERE id IS NOT NULL GROUP BY feed, id
"""

_WEEKLY_VOLUMES_TEMPLATE = """
WITH landed AS (
    SELECT feed, wave, landing_file, date_trunc('week', make_timestamp(epoch_us(landed_at)))::DATE AS week_start
    FROM ({landed})
), weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE AS week_start FROM landed
), volumes AS (
    SELECT week_start, feed, count(DISTINCT (wave, landing_file)) FILTER (wave IS NOT NULL) AS files,
        count(wave) AS row_count
    FROM (FROM weeks, (SELECT DISTINCT feed FROM landed)) LEFT JOIN landed USING (week_start, feed) GROUP BY ALL
), judged AS (
    SELECT *, median(row_count) OVER (
        PARTITION BY feed ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM volumes
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN 2 * row_count < usual_rows THEN 'short'
    WHEN row_count > 2 * usual_rows THEN 'surge' ELSE 'usual' END AS verdict
FROM judged
"""

_WEEKLY_FEEDS = {
    "orders": "order_feed",
    "status": "status_feed",
    "customers": "customer_feed",
    "employees": "employee_feed",
}
_FRANCHISE_FEEDS = {
    "customers": "franchise_customer_feed",
    "employees": "franchise_employee_feed",
}

_RECORD_FIELDS = {
    "orders": "order_id, order_timestamp, customer_id, store_region, notifications",
    "status": "order_id, order_status, status_timestamp",
    "customers": "customer_id, name, address, city, state, zip_code, email, change_epoch, operation",
    "employees": "employee_id, first_name, country, department, salary, hire_date, operation, process_date",
    "products": "product_id, product_name, category, price, stock, active, description",
}


def _delivery_volumes_sql(feeds: dict[str, str]) -> str:
    queries = (
        f"SELECT '{feed}' AS feed, wave, landing_file, landed_at FROM {table}"
        for feed, table in feeds.items()
    )
    return _WEEKLY_VOLUMES_TEMPLATE.format(landed=" UNION ALL ".join(queries))


def _repeated_deliveries_sql(feeds: dict[str, str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{feed}' AS feed, wave, landing_file, count(*) AS row_count,
            count(*) FILTER (copy_no > 1) AS repeated_rows, repeated_rows / row_count AS repeated_share
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY {_RECORD_FIELDS[feed]} ORDER BY landed_at, wave, landing_file) AS copy_no
            FROM {table}
        ) GROUP BY wave, landing_file""" for feed, table in feeds.items())


DELIVERY_VOLUMES = _delivery_volumes_sql(_WEEKLY_FEEDS)
FRANCHISE_DELIVERY_VOLUMES = _delivery_volumes_sql(_FRANCHISE_FEEDS)
REPEATED_DELIVERIES = _repeated_deliveries_sql(
    {**_WEEKLY_FEEDS, "products": "product_feed"}
)
FRANCHISE_REPEATED_DELIVERIES = _repeated_deliveries_sql(_FRANCHISE_FEEDS)
