"""The fulfilment reports as DuckDB SQL."""

from tillstream.reports.archive_sql import (
    EVENTS,
    ORDERS_WITH_DELIVERY_HOURS,
    STATUSES,
    VALID_ORDERS,
    has_event_sql,
)
from tillstream.reports.sales_sql import REGION_DAYS

_LIFECYCLE_STEPS = f"""(
    SELECT DISTINCT order_id, order_status AS status, order_status_timestamp AS time FROM {EVENTS}
    WHERE order_id IS NOT NULL AND time IS NOT NULL AND list_contains({STATUSES}, status)
)"""

REGION_SUMMARY = f"""
SELECT store_region, count(DISTINCT order_id) AS order_count,
    count(DISTINCT order_id) FILTER (order_status = 'delivered') AS delivered,
    count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled
FROM {VALID_ORDERS} JOIN status_feed USING (order_id) GROUP BY store_region
"""

ORDER_MILESTONES = f"""
SELECT order_id,
    min(order_status_timestamp) FILTER (order_status = 'placed') AS placed_at,
    min(order_status_timestamp) FILTER (order_status = 'preparing') AS preparing_at,
    min(order_status_timestamp) FILTER (order_status = 'on the way') AS on_the_way_at,
    min(order_status_timestamp) FILTER (order_status = 'delivered') AS delivered_at,
    min(order_status_timestamp) FILTER (order_status = 'canceled') AS canceled_at,
    count(*) AS event_count,
    count(*) FILTER (list_contains({STATUSES}, order_status) IS NOT TRUE) AS unknown_events
FROM {EVENTS} WHERE order_id IS NOT NULL GROUP BY order_id
"""

STATUS_TRANSITIONS = f"""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
    avg(gap) AS mean_hours, max(gap) AS max_hours
FROM (
    SELECT order_id, lag(status) OVER life AS from_status, status AS to_status,
        (epoch_us(time) - epoch_us(lag(time) OVER life)) / 3600e6 AS gap
    FROM {_LIFECYCLE_STEPS} WINDOW life AS (PARTITION BY order_id ORDER BY time, list_position({STATUSES}, status))
) WHERE from_status IS NOT NULL GROUP BY from_status, to_status
"""

ORDER_LIFECYCLE_FAULTS = f"""
WITH spans AS (
    SELECT order_id, status, min(time) AS earliest, max(time) AS latest FROM {_LIFECYCLE_STEPS} GROUP BY ALL
), needs (status, needed) AS (
    VALUES ('preparing', 'placed'), ('on the way', 'preparing'), ('canceled', 'preparing'),
        ('delivered', 'on the way')
), pairs AS (
    SELECT step.order_id, step.earliest, prior.earliest AS needed_at
    FROM spans step JOIN needs USING (status)
    LEFT JOIN spans prior ON prior.order_id = step.order_id AND prior.status = needed
), endings AS (
    SELECT order_id, count(*) AS outcomes, min(earliest) AS ended_at
    FROM spans WHERE status IN ('delivered', 'canceled') GROUP BY order_id
)
SELECT order_id, 'skipped_step' AS fault FROM pairs WHERE needed_at IS NULL
UNION SELECT order_id, 'out_of_order' FROM pairs WHERE earliest < needed_at
UNION SELECT order_id, 'both_outcomes' FROM endings WHERE outcomes = 2
UNION SELECT order_id, 'after_end' FROM spans JOIN endings USING (order_id)
    WHERE status NOT IN ('delivered', 'canceled') AND latest > ended_at
"""

DELIVERY_TIME_BY_REGION = f"""
SELECT order_month, store_region, len(hours) AS deliveries, list_avg(hours) AS mean_hours,
    hours[(len(hours) * 50 + 99) // 100] AS p50_hours,
    hours[(len(hours) * 90 + 99) // 100] AS p90_hours,
    hours[(len(hours) * 99 + 99) // 100] AS p99_hours
FROM (
    SELECT date_trunc('month', order_timestamp)::DATE AS order_month, store_region,
        list(delivery_hours ORDER BY delivery_hours) AS hours
    FROM {ORDERS_WITH_DELIVERY_HOURS} WHERE delivery_hours IS NOT NULL GROUP BY ALL
)
"""

SORTED_DELIVERY_HOURS = f"""
SELECT store_region, list(delivery_hours ORDER BY delivery_hours) AS hours
FROM {ORDERS_WITH_DELIVERY_HOURS} WHERE delivery_hours IS NOT NULL GROUP BY store_region
"""

WEEKLY_ORDER_FUNNEL = f"""
SELECT date_trunc('week', order_timestamp)::DATE AS week_start, store_region, count(*) AS order_count,
    count(*) FILTER ({has_event_sql("placed")}) AS placed,
    count(*) FILTER ({has_event_sql("preparing")}) AS preparing,
    count(*) FILTER ({has_event_sql("on the way")}) AS on_the_way,
    count(*) FILTER ({has_event_sql("delivered")}) AS delivered,
    count(*) FILTER ({has_event_sql("canceled")}) AS canceled,
    avg(({has_event_sql("canceled")})::INTEGER) AS cancel_rate
FROM {VALID_ORDERS} o GROUP BY week_start, store_region
"""

OPEN_ORDERS_BY_DAY = f"""
WITH spans AS (
    SELECT store_region, order_timestamp::DATE AS opens,
        CASE WHEN ended < opens THEN opens ELSE ended END AS closes
    FROM {VALID_ORDERS} LEFT JOIN (
        SELECT order_id, min(order_status_timestamp)::DATE AS ended
        FROM {EVENTS} WHERE order_status IN ('delivered', 'canceled') GROUP BY order_id
    ) USING (order_id)
)
SELECT day AS report_date, d.store_region, count(*) FILTER (opens = day) AS opened,
    count(*) FILTER (closes = day) AS closed,
    count(*) FILTER (opens <= day AND (closes IS NULL OR closes > day)) AS still_open
FROM {REGION_DAYS} d JOIN spans ON spans.store_region IS NOT DISTINCT FROM d.store_region
GROUP BY day, d.store_region
"""
