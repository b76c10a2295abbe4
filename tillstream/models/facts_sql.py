"""DuckDB SQL for the ground truth that the models return with their predictions, and for baselines to beat."""

from tillstream.reports.archive_sql import (
    ORDERS_WITH_DELIVERY_HOURS,
    VALID_ORDERS,
    has_event_sql,
)

_IS_HOLDOUT = "order_timestamp >= TIMESTAMP '2026-06-01'"
_LABELLED_ORDERS = (
    f"(SELECT *, {has_event_sql('canceled')} AS canceled FROM {VALID_ORDERS} o)"
)

HOLDOUT_CANCELLATIONS = f"SELECT order_id, order_timestamp, canceled FROM {_LABELLED_ORDERS} WHERE {_IS_HOLDOUT}"

RISK_BY_REGION = f"""
SELECT canceled, coalesce(avg(canceled::INTEGER) FILTER (NOT {_IS_HOLDOUT}) OVER (PARTITION BY store_region), 0) AS risk
FROM {_LABELLED_ORDERS} QUALIFY {_IS_HOLDOUT}
"""

HOLDOUT_DELIVERY_HOURS = f"""
SELECT order_id, order_timestamp, delivery_hours AS actual_hours FROM {ORDERS_WITH_DELIVERY_HOURS} WHERE {_IS_HOLDOUT}
"""

MEDIAN_TRAINING_HOURS = f"SELECT median(delivery_hours) FROM {ORDERS_WITH_DELIVERY_HOURS} WHERE NOT {_IS_HOLDOUT}"

MEAN_DAILY_TRAINING_ORDERS = f"""
SELECT store_region, count(*) / (DATE '2026-06-01' - DATE '2026-01-01') AS orders
FROM {VALID_ORDERS} WHERE NOT {_IS_HOLDOUT} AND store_region IS NOT NULL GROUP BY store_region
"""

JUNE_ORDERS = f"""
SELECT days.store_region, order_date, count(order_timestamp) AS actual_orders
FROM (SELECT store_region, DATE '2026-06-01' + unnest(range(28))::INTEGER AS order_date FROM ({MEAN_DAILY_TRAINING_ORDERS})) days
LEFT JOIN {VALID_ORDERS} o ON o.store_region = days.store_region AND order_timestamp::DATE = order_date
GROUP BY days.store_region, order_date
"""

CUSTOMER_FEATURES = f"""
SELECT customer_id, count(*) AS order_count,
    (max(max(order_timestamp)::DATE) OVER () - max(order_timestamp)::DATE)::INTEGER AS recency_days,
    avg(canceled::INTEGER) AS cancel_share
FROM {_LABELLED_ORDERS} GROUP BY customer_id
"""
