WITH moves AS (
    SELECT DISTINCT *,
        coalesce(quantity::BIGINT, 0)
            * CASE move_type WHEN 'receipt' THEN 1 WHEN 'adjust' THEN 1 WHEN 'sale' THEN -1 ELSE 0 END AS on_hand,
        coalesce(quantity::BIGINT, 0)
            * CASE move_type WHEN 'order' THEN 1 WHEN 'receipt' THEN -1 ELSE 0 END AS on_order,
        CASE WHEN move_type = 'sale' THEN quantity END AS sold,
        CASE WHEN move_type = 'sale' THEN try_cast(sale_value::VARCHAR AS DECIMAL(10, 2)) END AS revenue
    FROM stock_moves
),
pairs AS (SELECT product_code, unnest((SELECT list(store_code) FROM store_master)) AS store_code FROM product_master)
SELECT 202626 AS week_key, product_code, store_code, try_cast(coalesce(sum(on_hand), 0) AS INT) AS quantity_on_hand,
    try_cast(coalesce(sum(on_order), 0) AS INT) AS quantity_on_order,
    try_cast(coalesce(sum(sold) FILTER (move_date >= DATE '2026-06-22'), 0) AS INT) AS quantity_sold_wtd,
    try_cast(coalesce(sum(revenue) FILTER (move_date >= DATE '2026-06-22'), 0) AS DECIMAL(10, 2)) AS revenue_wtd
FROM pairs LEFT JOIN (SELECT * FROM moves WHERE move_date <= DATE '2026-06-28') USING (product_code, store_code)
GROUP BY product_code, store_code
