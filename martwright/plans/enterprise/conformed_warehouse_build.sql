WITH lines AS (SELECT DISTINCT * FROM till_lines),
moves AS (
    SELECT DISTINCT *,
        coalesce(quantity::BIGINT, 0)
            * CASE move_type WHEN 'receipt' THEN 1 WHEN 'adjust' THEN 1 WHEN 'sale' THEN -1 ELSE 0 END AS on_hand
    FROM stock_moves
),
sales AS (
    SELECT coalesce(category, 'Unknown') AS category, strftime(sold_at, '%Y%m')::INT AS month_key,
        coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS till_revenue
    FROM lines LEFT JOIN product_master USING (product_code) GROUP BY 1, 2
),
placed AS (
    SELECT coalesce(category, 'Unknown') AS category, strftime(event_date, '%Y%m')::INT AS month_key,
        count(*) AS orders_placed
    FROM (
        SELECT * FROM order_events WHERE status = 'ordered' AND event_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id DESC) = 1
    ) LEFT JOIN product_master USING (product_code)
    GROUP BY 1, 2
),
ledger AS (
    SELECT coalesce(category, 'Unknown') AS category, move_date, on_hand
    FROM moves LEFT JOIN product_master USING (product_code)
),
months AS (
    SELECT category, unnest(generate_series(
        date_trunc('month', min(move_date)), (SELECT max(move_date) FROM moves), INTERVAL 1 MONTH)) AS month
    FROM ledger GROUP BY category
),
stock AS (
    SELECT category, strftime(month, '%Y%m')::INT AS month_key, sum(on_hand)::BIGINT AS closing_on_hand
    FROM months JOIN ledger USING (category) WHERE move_date <= last_day(month) GROUP BY 1, 2
)
SELECT category, month_key, till_revenue, orders_placed, closing_on_hand
FROM sales FULL JOIN placed USING (category, month_key) FULL JOIN stock USING (category, month_key)
