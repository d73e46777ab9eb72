WITH moves AS (
    SELECT DISTINCT *,
        coalesce(quantity::BIGINT, 0)
            * CASE move_type WHEN 'receipt' THEN 1 WHEN 'adjust' THEN 1 WHEN 'sale' THEN -1 ELSE 0 END AS on_hand
    FROM stock_moves
)
SELECT product_name, sum(on_hand)::BIGINT AS total_on_hand_all_stores
FROM moves JOIN product_master USING (product_code) JOIN store_master USING (store_code)
WHERE move_date <= DATE '2026-06-28' GROUP BY product_name
