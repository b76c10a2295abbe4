"""DuckDB reference queries for the customer reports."""

from tillstream.reports.archive_sql import (
    CLEAN_CUSTOMER_CHANGES,
    DEDUPLICATED_CUSTOMER_CHANGES,
    LATEST_CUSTOMER_CHANGES,
    PERSONAL_FIELDS,
    VALID_ORDERS,
)
from tillstream.reports.quality_sql import QUARANTINED_CUSTOMER_CHANGES

CUSTOMERS_AS_OF = f"""
SELECT customer_id, {PERSONAL_FIELDS}, timestamp_datetime AS start_at
FROM {DEDUPLICATED_CUSTOMER_CHANGES} WHERE timestamp_datetime <= TIMESTAMP '2026-04-01'
QUALIFY change_epoch = max(change_epoch) OVER (PARTITION BY customer_id) AND NOT is_deleted
"""

CUSTOMER_FIELD_CHANGES = f"""
SELECT customer_id, timestamp_datetime AS changed_at, field_name,
    lag(new_value) OVER field AS old_value, new_value
FROM {DEDUPLICATED_CUSTOMER_CHANGES} UNPIVOT INCLUDE NULLS (new_value FOR field_name IN ({PERSONAL_FIELDS}))
WINDOW field AS (PARTITION BY customer_id, field_name ORDER BY change_epoch)
QUALIFY NOT is_deleted AND NOT lag(is_deleted) OVER field AND old_value IS DISTINCT FROM new_value
"""

ORDERS_WITH_CUSTOMER_VERSION = f"""
SELECT order_id, order_timestamp, o.customer_id,
    CASE WHEN NOT is_deleted THEN timestamp_datetime END AS version_start_at,
    CASE WHEN NOT is_deleted THEN city END AS city,
    CASE WHEN NOT is_deleted THEN state END AS state,
    CASE WHEN NOT is_deleted THEN zip_code END AS zip_code
FROM {VALID_ORDERS} o ASOF LEFT JOIN {DEDUPLICATED_CUSTOMER_CHANGES} c
    ON o.customer_id = c.customer_id AND o.order_timestamp >= c.timestamp_datetime
"""

CHANGE_METRICS_BY_WAVE = f"""
WITH changes AS {CLEAN_CUSTOMER_CHANGES},
waves AS (
    SELECT wave, lag(wave) OVER (ORDER BY wave) AS previous FROM (SELECT DISTINCT wave FROM customer_feed)
), states AS (
    SELECT waves.wave, previous, customer_id, max(change_epoch) AS sequence,
        max(change_epoch) FILTER (is_deleted) IS DISTINCT FROM max(change_epoch) AS is_current
    FROM waves JOIN changes ON changes.wave <= waves.wave GROUP BY ALL
), moves AS (
    SELECT new.*, old.sequence AS old_sequence, coalesce(old.is_current, false) AS was_current
    FROM states new LEFT JOIN states old ON old.wave = new.previous AND old.customer_id = new.customer_id
)
SELECT wave,
    (SELECT count(*) FROM changes WHERE wave = w.wave) AS clean_changes,
    (SELECT count(*) FROM changes JOIN moves USING (wave, customer_id)
        WHERE wave = w.wave AND change_epoch < old_sequence) AS stale_changes,
    (SELECT count(*) FROM moves WHERE wave = w.wave AND is_current AND NOT was_current) AS inserted,
    (SELECT count(*) FROM moves
        WHERE wave = w.wave AND is_current AND was_current AND sequence > old_sequence) AS updated,
    (SELECT count(*) FROM moves WHERE wave = w.wave AND was_current AND NOT is_current) AS deleted,
    (SELECT count(*) FROM moves WHERE wave = w.wave AND is_current) AS current_customers
FROM waves w
"""

OUTDATED_CUSTOMERS = f"""
SELECT customer_id,
    CASE is_deleted WHEN true THEN 'deleted' WHEN false THEN 'older_state' ELSE 'missing' END AS shown_as,
    timestamp_datetime AS applied_at, make_timestamp(dropped.change_epoch * 1000000) AS dropped_at,
    broken_rules
FROM ({QUARANTINED_CUSTOMER_CHANGES}) dropped LEFT JOIN {LATEST_CUSTOMER_CHANGES} kept USING (customer_id)
WHERE (dropped.change_epoch <= kept.change_epoch) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY dropped.change_epoch DESC, broken_rules DESC) = 1
"""

PURGED_CUSTOMER_CHANGES = f"""
SELECT customer_id, CASE WHEN NOT purged THEN COLUMNS({PERSONAL_FIELDS.split(", ")}) END,
    change_epoch, operation, purged
FROM (
    SELECT *, customer_id IN (SELECT customer_id FROM {LATEST_CUSTOMER_CHANGES} WHERE is_deleted) AS purged
    FROM customer_feed
)
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE used AS (
    SELECT * FROM {CLEAN_CUSTOMER_CHANGES} WHERE NOT is_deleted
), links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY lower(email)) AS b FROM used
    UNION SELECT customer_id, min(customer_id) OVER (PARTITION BY address, zip_code) FROM used
        WHERE address <> '' AND zip_code <> ''
), neighbours AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached (origin, customer_id) AS (
    SELECT a, a FROM neighbours GROUP BY a HAVING a = min(least(a, b))
    UNION SELECT origin, b FROM reached JOIN neighbours ON a = customer_id WHERE b > origin
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id
"""

TIED_CUSTOMER_CHANGES = f"""
WITH cells AS (
    FROM (SELECT *, is_deleted::VARCHAR AS deleted FROM {CLEAN_CUSTOMER_CHANGES})
    UNPIVOT INCLUDE NULLS (content FOR field IN (deleted, {PERSONAL_FIELDS}))
), disputes AS (
    SELECT customer_id, timestamp_datetime AS changed_at, field, count(*) AS changes FROM cells
    GROUP BY ALL HAVING count(DISTINCT [content]) FILTER (field = 'deleted' OR NOT is_deleted) > 1
)
SELECT customer_id, changed_at, changes, string_agg(field, ',' ORDER BY field) AS disputed_fields
FROM disputes GROUP BY ALL
"""
