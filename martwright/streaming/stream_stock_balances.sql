WITH moves AS (
    SELECT DISTINCT *,
        coalesce(quantity::BIGINT, 0)
            * CASE move_type WHEN 'receipt' THEN 1 WHEN 'adjust' THEN 1 WHEN 'sale' THEN -1 ELSE 0 END AS on_hand
    FROM stock_moves
)
SELECT product_code, store_code, sum(on_hand)::BIGINT AS quantity_on_hand,
    (coalesce(sum(quantity) FILTER (move_type = 'order'), 0)
        - coalesce(sum(quantity) FILTER (move_type = 'receipt'), 0))::BIGINT AS quantity_on_order,
    count(*) AS move_count, max(move_date) AS last_move_date
FROM moves GROUP BY ALL
