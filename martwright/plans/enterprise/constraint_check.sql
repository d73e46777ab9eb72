WITH uses AS (
    SELECT 'till_lines.product_code' AS column_name, 'product' AS parent, product_code AS value FROM till_lines
    UNION ALL SELECT 'stock_moves.product_code', 'product', product_code FROM stock_moves
    UNION ALL SELECT 'promo_calendar.product_code', 'product', product_code FROM promo_calendar
    UNION ALL SELECT 'till_lines.store_code', 'store', store_code FROM till_lines
    UNION ALL SELECT 'stock_moves.store_code', 'store', store_code FROM stock_moves
    UNION ALL SELECT 'till_lines.customer_key', 'customer', customer_key::VARCHAR FROM till_lines
),
members AS (
    SELECT 'product' AS parent, product_code AS value, true AS listed FROM product_master
    UNION SELECT 'store', store_code, true FROM store_master
    UNION SELECT 'customer', customer_key::VARCHAR, true FROM customer_feed
),
checks (column_name) AS (
    VALUES ('till_lines.product_code'), ('stock_moves.product_code'), ('promo_calendar.product_code'),
        ('till_lines.store_code'), ('stock_moves.store_code'), ('till_lines.customer_key')
)
SELECT column_name, count(parent) AS row_count, count(parent) - count(value) AS null_rows,
    count(value) FILTER (listed IS NULL) AS orphan_rows, count(DISTINCT value) FILTER (listed IS NULL) AS orphan_values,
    null_rows = 0 AND orphan_rows = 0 AS passed
FROM checks LEFT JOIN uses USING (column_name) LEFT JOIN members USING (parent, value)
GROUP BY column_name
