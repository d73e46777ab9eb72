WITH lines AS (SELECT DISTINCT * FROM till_lines),
products AS (SELECT product_code, row_number() OVER (ORDER BY product_code) AS p FROM product_master),
stores AS (SELECT store_code, row_number() OVER (ORDER BY store_code) AS s FROM store_master)
SELECT line_id, strftime(sold_at, '%Y%m%d')::INT AS date_key, coalesce(p, -1) AS product_key,
    coalesce(s, -1) AS store_key,
    CASE WHEN p IS NULL AND s IS NULL THEN 'unknown_both' WHEN p IS NULL THEN 'unknown_product'
        WHEN s IS NULL THEN 'unknown_store' ELSE 'ok' END AS resolution
FROM lines LEFT JOIN products USING (product_code) LEFT JOIN stores USING (store_code)
