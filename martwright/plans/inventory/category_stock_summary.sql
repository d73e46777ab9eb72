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
weeks AS (
    SELECT product_code, store_code, unnest(generate_series(
        date_trunc('week', min(move_date)), (SELECT max(move_date) FROM moves), INTERVAL 7 DAY))::DATE AS monday
    FROM moves JOIN product_master USING (product_code) JOIN store_master USING (store_code)
    GROUP BY product_code, store_code
),
snapshot AS (
    SELECT yearweek(monday) AS week_key, product_code, store_code,
        try_cast(sum(on_hand) AS INT) AS held, try_cast(sum(on_order) AS INT) AS awaited,
        try_cast(coalesce(sum(sold) FILTER (move_date >= monday), 0) AS INT) AS units,
        try_cast(coalesce(sum(revenue) FILTER (move_date >= monday), 0) AS DECIMAL(10, 2)) AS amount
    FROM weeks JOIN moves USING (product_code, store_code) WHERE move_date <= monday + 6 GROUP BY ALL
)
SELECT category, sum(held) FILTER (week_key = 202626)::BIGINT AS quantity_on_hand,
    sum(awaited) FILTER (week_key = 202626)::BIGINT AS quantity_on_order,
    sum(held) / count(DISTINCT week_key) AS avg_on_hand,
    sum(units)::BIGINT AS units_sold, sum(amount)::DECIMAL(20, 2) AS revenue
FROM snapshot JOIN product_master USING (product_code) GROUP BY category
