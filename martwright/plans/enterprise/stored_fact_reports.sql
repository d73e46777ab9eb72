WITH sales AS (
    SELECT sold_at::DATE AS day, product_code, store_code, category,
        coalesce(try_cast(sum(quantity_sold::DECIMAL(20, 0) * unit_price) AS DECIMAL(10, 2)), 0) AS amount
    FROM (SELECT DISTINCT * FROM till_lines)
    JOIN product_master USING (product_code) JOIN store_master USING (store_code)
    GROUP BY ALL
),
stock AS (
    SELECT product_code, store_code, product_name, coalesce(try_cast(sum(
        quantity::BIGINT * CASE move_type WHEN 'receipt' THEN 1 WHEN 'adjust' THEN 1 WHEN 'sale' THEN -1 END
    ) AS INT), 0) AS balance
    FROM (SELECT DISTINCT * FROM stock_moves)
    JOIN product_master USING (product_code) JOIN store_master USING (store_code)
    WHERE move_date <= DATE '2026-06-28' GROUP BY ALL
),
orders AS (
    SELECT arg_max(status, list_position(['ordered', 'paid', 'shipped', 'delivered'], status)) AS furthest
    FROM order_events WHERE event_date IS NOT NULL GROUP BY order_id
    HAVING bool_or(status = 'ordered' AND product_code IN (SELECT product_code FROM product_master))
),
reports (report, label, value) AS (
    SELECT 'sales', category, sum(amount) FROM sales GROUP BY category
    UNION ALL SELECT 'stock', product_name, sum(balance)::BIGINT FROM stock GROUP BY product_name
    UNION ALL SELECT 'orders', furthest, count(*) FROM orders GROUP BY furthest
    UNION ALL SELECT 'attendance', class_key::VARCHAR, count(DISTINCT student_key) FROM attendance_scans
        WHERE date_key = 20260617 AND student_key IS NOT NULL AND teacher_key IS NOT NULL GROUP BY class_key
    UNION ALL SELECT 'zero_sellers', product_code, 0 FROM product_master
        SEMI JOIN (FROM promo_calendar WHERE DATE '2026-06-17' BETWEEN start_date AND end_date) USING (product_code)
        ANTI JOIN (
            SELECT product_code FROM sales WHERE day = DATE '2026-06-17' GROUP BY product_code HAVING sum(amount) <> 0
        ) USING (product_code)
)
SELECT report, label, value::DECIMAL(22, 2) AS value FROM reports
