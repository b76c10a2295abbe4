"""The product reports as DuckDB SQL."""

LATEST_PRODUCTS = """
SELECT product_id, product_name, category, price, stock, active, description,
    min(wave) OVER (PARTITION BY product_id) AS first_wave, wave AS last_wave
FROM product_feed WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY wave DESC, price DESC NULLS LAST, stock DESC NULLS LAST, active DESC NULLS LAST,
        product_name DESC NULLS LAST, category DESC NULLS LAST, description DESC NULLS LAST) = 1
"""

STOCK_VALUE_BY_CATEGORY = f"""
SELECT category, count(*) AS products, count(*) FILTER (stock <= 0) AS out_of_stock,
    count(*) FILTER ((isfinite(price) AND price > 0) IS NOT TRUE) AS unpriced,
    coalesce(sum(price * stock) FILTER (isfinite(price) AND price > 0 AND stock > 0), 0) AS stock_value
FROM ({LATEST_PRODUCTS}) WHERE active GROUP BY category
"""

PRODUCT_PRICE_CHANGES = """
SELECT product_id, wave, lag(price) OVER waves AS old_price, price AS new_price,
    CASE WHEN isfinite(old_price) AND old_price > 0 THEN price / old_price - 1 END AS relative_change
FROM (
    SELECT * FROM product_feed WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, wave ORDER BY price DESC NULLS LAST) = 1
)
WINDOW waves AS (PARTITION BY product_id ORDER BY wave)
QUALIFY row_number() OVER waves > 1 AND old_price IS DISTINCT FROM new_price
"""
