"""DuckDB SQL queries for the staff reports."""

from tillstream.reports.archive_sql import DEDUPLICATED_EMPLOYEE_CHANGES

MONTHLY_HEADCOUNT_PAYROLL = f"""
WITH changes AS {DEDUPLICATED_EMPLOYEE_CHANGES},
months AS (
    SELECT last_day(unnest(
        generate_series(date_trunc('month', min(process_date)), max(process_date), INTERVAL 1 MONTH)
    )) AS month_end FROM changes
), latest AS (
    SELECT * FROM months JOIN changes ON process_date <= month_end
    QUALIFY process_date = max(process_date) OVER (PARTITION BY month_end, employee_id)
)
SELECT month_end, country, department, count(*) AS headcount, coalesce(sum(salary), 0)::BIGINT AS payroll
FROM latest WHERE NOT is_deleted GROUP BY month_end, country, department
"""

MONTHLY_STAFF_TURNOVER = f"""
WITH moves AS (
    SELECT date_trunc('month', process_date)::DATE AS month, is_deleted, department,
        lag(is_deleted, 1, true) OVER career AS was_absent, lag(department) OVER career AS old_department
    FROM {DEDUPLICATED_EMPLOYEE_CHANGES} WINDOW career AS (PARTITION BY employee_id ORDER BY process_date)
), transfers AS (
    SELECT * FROM moves WHERE NOT was_absent AND NOT is_deleted AND department IS DISTINCT FROM old_department
)
SELECT month, department, count(*) FILTER (kind = 1) AS joined, count(*) FILTER (kind = 2) AS departed,
    count(*) FILTER (kind = 3) AS transferred_in, count(*) FILTER (kind = 4) AS transferred_out
FROM (
    SELECT month, department, 1 AS kind FROM moves WHERE was_absent AND NOT is_deleted
    UNION ALL SELECT month, old_department, 2 FROM moves WHERE is_deleted AND NOT was_absent
    UNION ALL SELECT month, department, 3 FROM transfers
    UNION ALL SELECT month, old_department, 4 FROM transfers
) GROUP BY month, department
"""
