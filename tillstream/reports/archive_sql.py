"""DuckDB subqueries for the archive's typed and validated rows.

Each `*_sql` module is the reference implementation for the corresponding report module, written for
clarity rather than scale. The tests compare their results.
"""


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp, yielding null if it is malformed."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({column}, '{date_pattern}({time_pattern})?') THEN TRY_CAST({column} AS TIMESTAMP)
        WHEN regexp_full_match({column}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(TRY_CAST({column} AS TIMESTAMPTZ))) END"""


CUTOFF = "TIMESTAMP '2026-01-01'"
STATUSES = "['placed', 'preparing', 'on the way', 'delivered', 'canceled']"
PERSONAL_FIELDS = "name, address, city, state, zip_code, email"
IS_VALID_EMAIL = (
    r"regexp_full_match(email, '[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\.[A-Za-z]{2,5}')"
)

TYPED_ORDERS = f"(SELECT * REPLACE ({parse_timestamp_sql('order_timestamp')} AS order_timestamp) FROM order_feed)"

VALID_ORDERS = f"(SELECT * FROM {TYPED_ORDERS} WHERE order_timestamp > {CUTOFF})"

EVENTS = f"""(
    SELECT order_id, order_status, {parse_timestamp_sql("status_timestamp")} AS order_status_timestamp FROM status_feed
)"""

CLEAN_CUSTOMER_CHANGES = f"""(
    SELECT *, make_timestamp(change_epoch * 1000000) AS timestamp_datetime, operation = 'DELETE' AS is_deleted
    FROM customer_feed
    WHERE operation = 'DELETE' OR (operation IS NOT NULL AND {IS_VALID_EMAIL})
)"""

DEDUPLICATED_CUSTOMER_CHANGES = f"""(
    SELECT * FROM {CLEAN_CUSTOMER_CHANGES}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, change_epoch
        ORDER BY is_deleted DESC, name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
            state DESC NULLS LAST, zip_code DESC NULLS LAST, email DESC NULLS LAST) = 1
)"""

LATEST_CUSTOMER_CHANGES = f"""(
    SELECT * FROM {DEDUPLICATED_CUSTOMER_CHANGES}
    QUALIFY change_epoch = max(change_epoch) OVER (PARTITION BY customer_id)
)"""

CURRENT_CUSTOMERS = f"(SELECT * FROM {LATEST_CUSTOMER_CHANGES} WHERE NOT is_deleted)"

CLEAN_EMPLOYEE_CHANGES = """(
    SELECT employee_id, nullif(first_name, '') AS first_name, upper(nullif(country, '')) AS country,
        nullif(department, '') AS department, salary, hire_date, nullif(operation, '') AS operation,
        process_date
    FROM employee_feed WHERE employee_id IS NOT NULL
)"""

DEDUPLICATED_EMPLOYEE_CHANGES = f"""(
    SELECT *, operation IS NOT DISTINCT FROM 'delete' AS is_deleted FROM {CLEAN_EMPLOYEE_CHANGES}
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, process_date
        ORDER BY is_deleted DESC, first_name DESC NULLS LAST, country DESC NULLS LAST,
            department DESC NULLS LAST, salary DESC NULLS LAST, hire_date DESC NULLS LAST) = 1
)"""

ORDERS_WITH_DELIVERY_HOURS = f"""(
    SELECT o.*, CASE WHEN delivered_at >= order_timestamp
        THEN (epoch_us(delivered_at) - epoch_us(order_timestamp)) / 3600e6 END AS delivery_hours
    FROM {VALID_ORDERS} o LEFT JOIN (
        SELECT order_id, min(order_status_timestamp) AS delivered_at
        FROM {EVENTS} WHERE order_status = 'delivered' GROUP BY order_id
    ) d ON o.order_id = d.order_id
)"""


def has_event_sql(status: str) -> str:
    """Return a SQL predicate that checks whether the order aliased `o` has an event with `status`."""
    return f"EXISTS (FROM status_feed s WHERE s.order_id = o.order_id AND s.order_status = '{status}')"
