WITH uses AS (
    SELECT 'sales' AS process, 'product' AS dimension, product_code AS member FROM till_lines
    UNION SELECT 'sales', 'store', store_code FROM till_lines
    UNION SELECT 'sales', 'customer', customer_key::VARCHAR FROM till_lines
    UNION SELECT 'inventory', 'product', product_code FROM stock_moves
    UNION SELECT 'inventory', 'store', store_code FROM stock_moves
    UNION SELECT 'orders', 'product', product_code FROM order_events
    UNION SELECT 'orders', 'customer', customer_key::VARCHAR FROM order_events
    UNION SELECT 'promotions', 'product', product_code FROM promo_calendar
),
members AS (
    SELECT 'product' AS dimension, product_code AS member FROM product_master
    UNION SELECT 'store', store_code FROM store_master
    UNION SELECT 'customer', customer_key::VARCHAR FROM customer_feed
),
cells (process, dimension, is_used) AS (
    VALUES ('sales', 'product', true), ('sales', 'store', true), ('sales', 'customer', true),
        ('inventory', 'product', true), ('inventory', 'store', true), ('inventory', 'customer', false),
        ('orders', 'product', true), ('orders', 'store', false), ('orders', 'customer', true),
        ('promotions', 'product', true), ('promotions', 'store', false), ('promotions', 'customer', false)
),
counts AS (
    SELECT process, dimension,
        (SELECT count(*) FROM uses u JOIN members USING (dimension, member)
            WHERE u.process = c.process AND u.dimension = c.dimension) AS matched,
        (SELECT count(member) FROM uses u WHERE u.process = c.process AND u.dimension = c.dimension) AS named,
        (SELECT count(*) FROM members m WHERE m.dimension = c.dimension) AS listed
    FROM cells c WHERE is_used
)
SELECT process, dimension, is_used, matched AS members_used, named - matched AS members_unknown,
    listed - matched AS members_unused, named = matched AS conformed
FROM cells LEFT JOIN counts USING (process, dimension)
