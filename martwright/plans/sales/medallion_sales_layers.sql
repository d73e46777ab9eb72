WITH silver AS (
    SELECT DISTINCT line_id, sold_at, quantity_sold, unit_price,
        translate(trim(product_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product_code,
        translate(trim(store_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS store_code
    FROM till_lines WHERE product_code IS NOT NULL AND quantity_sold IS NOT NULL AND unit_price >= 0
)
SELECT strftime(sold_at, '%Y%m')::INT AS month_key, coalesce(category, 'Unknown') AS category,
    coalesce(region, 'Unknown') AS region, count(*) AS line_count, sum(quantity_sold)::BIGINT AS units,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS revenue
FROM silver LEFT JOIN product_master USING (product_code) LEFT JOIN store_master USING (store_code)
GROUP BY 1, 2, 3
