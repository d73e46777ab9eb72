WITH moves AS (
    SELECT DISTINCT *,
        coalesce(quantity::BIGINT, 0)
            * CASE move_type WHEN 'receipt' THEN 1 WHEN 'adjust' THEN 1 WHEN 'sale' THEN -1 ELSE 0 END AS on_hand
    FROM stock_moves
),
weeks AS (
    SELECT product_code, store_code, unnest(generate_series(
        date_trunc('week', min(move_date)), (SELECT max(move_date) FROM moves), INTERVAL 7 DAY))::DATE AS monday
    FROM moves GROUP BY product_code, store_code
),
snapshot AS (
    SELECT product_code, store_code, yearweek(monday)::VARCHAR AS week, sum(on_hand) AS quantity_on_hand,
        coalesce(sum(quantity) FILTER (move_type = 'sale' AND move_date >= monday), 0) AS quantity_sold_wtd
    FROM weeks JOIN moves USING (product_code, store_code) WHERE move_date <= monday + 6 GROUP BY ALL
),
cells AS (UNPIVOT snapshot ON quantity_on_hand, quantity_sold_wtd INTO NAME measure VALUE amount),
sums AS (
    SELECT measure, 'week' AS grouped_by, week AS group_value, sum(amount)::BIGINT AS plain FROM cells GROUP BY ALL
    UNION ALL
    SELECT measure, 'product', product_code, sum(amount)::BIGINT FROM cells GROUP BY ALL
)
SELECT measure, grouped_by, group_value, NOT (measure = 'quantity_on_hand' AND grouped_by = 'product') AS allowed,
    CASE WHEN allowed THEN plain END AS total, plain AS unguarded_total
FROM sums
