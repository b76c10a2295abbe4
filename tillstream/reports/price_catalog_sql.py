"""The price catalog reports as DuckDB SQL. Assumes an archive with change batches 1 to 4."""

from tillstream.reports.products_sql import LATEST_PRODUCTS

_BATCHES = range(1, 5)


def merge_step(batch: int, changes: str = "changes") -> str:
    """Build the CTEs that merge one batch of `changes` into the previous catalog state."""
    previous_catalog = f"catalog_{batch - 1}"
    return f"""
    judged_{batch} AS MATERIALIZED (
        SELECT *, EXISTS (FROM {previous_catalog} t WHERE t.product_id = c.product_id) AS matched,
            EXISTS (
                SELECT product_id FROM {changes}
                WHERE batch_no = {batch} AND product_id IN (SELECT product_id FROM {previous_catalog})
                GROUP BY product_id HAVING count(*) > 1) AS refused
        FROM {changes} c WHERE batch_no = {batch}
    ), effects_{batch} AS MATERIALIZED (
        SELECT {batch} AS batch_no, t.product_id, t.product_name,
            CASE c.status WHEN 'update' THEN c.price ELSE t.price END AS price,
            CASE c.status WHEN 'update' THEN c.status ELSE t.status END AS status, c.status AS request
        FROM {previous_catalog} t LEFT JOIN judged_{batch} c ON t.product_id = c.product_id AND NOT refused
        UNION ALL
        SELECT batch_no, product_id, product_name, price, status, 'inserted' FROM judged_{batch}
        WHERE status = 'new' AND NOT matched AND NOT refused
    ), catalog_{batch} AS MATERIALIZED (
        SELECT * EXCLUDE (request) FROM effects_{batch} WHERE request IS DISTINCT FROM 'delete'
    )"""


def _union_batches_sql(cte_prefix: str) -> str:
    return " UNION ALL ".join(
        f"SELECT * FROM {cte_prefix}_{batch}" for batch in _BATCHES
    )


CHANGES_AND_INITIAL_CATALOG = """changes AS (
    SELECT * REPLACE (nullif(product_name, '') AS product_name, nullif(status, '') AS status)
    FROM catalog_changes
), catalog_0 AS (
    SELECT 0 AS batch_no, * REPLACE (nullif(product_name, '') AS product_name, nullif(status, '') AS status)
    FROM catalog_base
)"""

MERGED_CATALOGS = f"""
WITH {CHANGES_AND_INITIAL_CATALOG}, {", ".join(map(merge_step, _BATCHES))},
judged AS ({_union_batches_sql("judged")}),
effects AS (SELECT *, 'inserted' AS request FROM catalog_0 UNION ALL {_union_batches_sql("effects")}),
accepted AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) - 1 AS version
    FROM (SELECT 0 AS batch_no UNION SELECT batch_no FROM judged WHERE NOT refused)
), versions AS (
    SELECT version, product_id, product_name, price, status
    FROM effects JOIN accepted USING (batch_no) WHERE request IS DISTINCT FROM 'delete'
)
"""

CATALOG_HISTORY = f"""{MERGED_CATALOGS}
SELECT version, CASE version WHEN 0 THEN 'create' ELSE 'merge' END AS operation,
    nullif(accepted.batch_no, 0) AS batch_no, count(*) FILTER (request = 'inserted') AS rows_inserted,
    count(*) FILTER (request = 'update') AS rows_updated, count(*) FILTER (request = 'delete') AS rows_deleted,
    (SELECT count(*) FROM versions WHERE versions.version = accepted.version) AS total_rows
FROM accepted LEFT JOIN effects USING (batch_no) GROUP BY version, accepted.batch_no
"""

CATALOG_AFTER_FIRST_MERGE = (
    f"{MERGED_CATALOGS} SELECT * EXCLUDE (version) FROM versions WHERE version = 1"
)

CATALOG_VERSION_DIFF = f"""{MERGED_CATALOGS},
newer AS (SELECT * FROM versions WHERE version > 0),
older AS (
    SELECT * REPLACE (version + 1 AS version) FROM versions WHERE version < (SELECT max(version) FROM accepted)
)
SELECT version, 'added' AS change_type, * EXCLUDE (version) FROM (FROM newer EXCEPT ALL FROM older)
UNION ALL SELECT version, 'removed', * EXCLUDE (version) FROM (FROM older EXCEPT ALL FROM newer)
"""

MERGE_CHANGE_OUTCOMES = f"""{MERGED_CATALOGS}
SELECT batch_no, product_id, status, CASE
    WHEN refused THEN 'refused'
    WHEN status = 'update' AND matched THEN 'updated'
    WHEN status = 'delete' AND matched THEN 'deleted'
    WHEN status IN ('update', 'delete') THEN 'unknown_product'
    WHEN status = 'new' AND matched THEN 'already_listed'
    WHEN status = 'new' THEN 'inserted'
    ELSE 'unknown_status' END AS outcome
FROM judged
"""

CATALOG_WITH_CATEGORIES = """
SELECT product_id, product_name, price, (
    SELECT category FROM product_feed p WHERE p.product_id = c.product_id
    ORDER BY wave DESC, category DESC NULLS LAST LIMIT 1) AS category
FROM catalog_base c
"""

CATALOG_SORTED_EXPORT = (
    "SELECT row_number() OVER (ORDER BY product_id) AS row_no, * FROM catalog_base"
)

CATALOG_MISMATCHES = f"""{MERGED_CATALOGS}
SELECT product_id, CASE
        WHEN c.product_id IS NULL THEN CASE WHEN active THEN 'not_listed' END
        WHEN p.product_id IS NULL THEN 'never_delivered'
        WHEN NOT active THEN 'off_sale'
        WHEN price IS DISTINCT FROM listed_from OR price IS DISTINCT FROM listed_to THEN 'other_price'
    END AS mismatch, listed_from, listed_to, price AS delivered_price
FROM (
    SELECT product_id, min(price) AS listed_from, max(price) AS listed_to
    FROM catalog_{_BATCHES[-1]} WHERE product_id IS NOT NULL GROUP BY product_id
) c FULL JOIN ({LATEST_PRODUCTS}) p USING (product_id)
WHERE mismatch IS NOT NULL
"""
