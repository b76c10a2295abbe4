"""The data quality reports as DuckDB SQL."""

from tillstream.reports.archive_sql import (
    CUTOFF,
    IS_VALID_EMAIL,
    PERSONAL_FIELDS,
    STATUSES,
    TYPED_ORDERS,
)

_RULE_CHECKS = f"""(
    SELECT wave, 'orders' AS feed, 'valid_notifications' AS rule, 'warn' AS action,
        notifications IN ('Y', 'N') AS holds FROM order_feed
    UNION ALL SELECT wave, 'orders', 'valid_date', 'drop', order_timestamp > {CUTOFF} FROM {TYPED_ORDERS}
    UNION ALL SELECT wave, 'orders', 'valid_id', 'fail', customer_id IS NOT NULL FROM order_feed
    UNION ALL SELECT wave, 'status', 'valid_order_status', 'warn',
        list_contains({STATUSES}, order_status) FROM status_feed
    UNION ALL SELECT wave, 'customers', 'valid_id', 'fail', customer_id IS NOT NULL FROM customer_feed
    UNION ALL SELECT wave, 'customers', 'valid_operation', 'drop', operation IS NOT NULL FROM customer_feed
    UNION ALL SELECT wave, 'customers', 'valid_name', 'warn',
        operation = 'DELETE' OR name IS NOT NULL FROM customer_feed
    UNION ALL SELECT wave, 'customers', 'valid_address', 'warn',
        operation = 'DELETE' OR (address || city || state || zip_code) IS NOT NULL FROM customer_feed
    UNION ALL SELECT wave, 'customers', 'valid_email', 'drop',
        operation = 'DELETE' OR {IS_VALID_EMAIL} FROM customer_feed
    UNION ALL SELECT wave, 'employees', 'valid_emp_id', 'drop', employee_id IS NOT NULL FROM employee_feed
)"""

RULE_RESULTS = f"""
SELECT feed, rule, action, count(*) FILTER (holds) AS passed_rows,
    count(*) FILTER (holds IS NOT TRUE) AS failed_rows
FROM {_RULE_CHECKS} GROUP BY feed, rule, action
"""

WAVE_VERDICTS = f"""
WITH counts AS (
    SELECT wave, feed, rule, action, count(*) AS checked_rows,
        count(*) FILTER (holds IS NOT TRUE) AS failed_rows
    FROM {_RULE_CHECKS} GROUP BY wave, feed, rule, action
), rates AS (
    SELECT * EXCLUDE (action), failed_rows / checked_rows AS rate,
        rate <= CASE action WHEN 'fail' THEN 0 ELSE 0.05 END AS passed
    FROM counts
)
SELECT *, bool_and(passed) OVER (PARTITION BY wave) AS wave_passed FROM rates
"""

WARNED_VALUES = f"""
SELECT rule, bad_value, count(*) AS row_count, min(wave) AS first_wave, max(wave) AS last_wave
FROM (
    SELECT 'valid_notifications' AS rule, notifications AS bad_value, wave
    FROM order_feed WHERE (notifications IN ('Y', 'N')) IS NOT TRUE
    UNION ALL
    SELECT 'valid_order_status', order_status, wave
    FROM status_feed WHERE list_contains({STATUSES}, order_status) IS NOT TRUE
) GROUP BY rule, bad_value
"""

QUARANTINED_CUSTOMER_CHANGES = f"""
SELECT * EXCLUDE (landed_at), concat_ws(',',
    CASE WHEN (operation = 'DELETE' OR {IS_VALID_EMAIL}) IS NOT TRUE THEN 'valid_email' END,
    CASE WHEN operation IS NULL THEN 'valid_operation' END) AS broken_rules
FROM customer_feed WHERE broken_rules <> ''
"""

TEXT_PROFILES = f"""
WITH cells AS (
    SELECT 'order_feed' AS table_name, column_name, cell FROM order_feed
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (order_timestamp, store_region, notifications))
    UNION ALL SELECT 'status_feed', column_name, cell FROM status_feed
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (order_status, status_timestamp))
    UNION ALL SELECT 'customer_feed', column_name, cell FROM customer_feed
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({PERSONAL_FIELDS}, operation))
), tops AS (
    SELECT table_name, column_name, cell AS top_value, count(*) AS top_rows
    FROM cells WHERE cell IS NOT NULL GROUP BY table_name, column_name, cell
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, cell) = 1
), totals AS (
    SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_rows,
        count(*) FILTER (cell = '') AS empty_rows, count(DISTINCT cell) AS distinct_values,
        max(length(cell))::INTEGER AS max_length
    FROM cells GROUP BY table_name, column_name
)
SELECT totals.*, top_value, coalesce(top_rows, 0) AS top_rows
FROM totals LEFT JOIN tops USING (table_name, column_name)
"""
