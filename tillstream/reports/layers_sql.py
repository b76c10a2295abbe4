"""The metadata report for the published order tables as DuckDB SQL."""

from tillstream.plans.orders import ORDERS_BRONZE, ORDERS_BY_DATE, ORDERS_SILVER
from tillstream.reports.archive_sql import VALID_ORDERS

ORDER_LAYERS = f"""
SELECT 'bronze' AS layer, 'orders_bronze' AS table_name, 'bronze' AS quality, false AS reset_allowed,
    '{ORDERS_BRONZE.comment}' AS table_comment, count(*) AS row_count
FROM order_feed
UNION ALL
SELECT 'silver', 'orders_silver', 'silver', true, '{ORDERS_SILVER.comment}', count(*) FROM {VALID_ORDERS}
UNION ALL
SELECT 'gold', 'orders_by_date', 'gold', true, '{ORDERS_BY_DATE.comment}', count(*)
FROM (SELECT DISTINCT order_timestamp::DATE, store_region FROM {VALID_ORDERS})
"""
