WITH moves AS (
    SELECT DISTINCT *,
        quantity::BIGINT * CASE move_type WHEN 'receipt' THEN 1 WHEN 'adjust' THEN 1 WHEN 'sale' THEN -1 END AS effect
    FROM stock_moves
),
ranges AS (
    SELECT *,
        sum(abs(effect)) OVER (PARTITION BY product_code, store_code, effect > 0 ORDER BY move_date, move_id) AS high
    FROM moves WHERE effect <> 0
),
matches AS (
    SELECT l.move_id, greatest(l.move_date, t.move_date) AS left_on,
        least(l.high, t.high) - greatest(l.high - l.effect, t.high + t.effect) AS units
    FROM ranges l JOIN ranges t USING (product_code, store_code) WHERE l.effect > 0 AND t.effect < 0 AND units > 0
)
SELECT move_id, product_code, store_code, move_date AS arrived_on, effect AS quantity_in,
    (effect - coalesce(sum(units), 0))::BIGINT AS quantity_left, min(left_on) AS first_out_on,
    CASE WHEN sum(units) = effect THEN max(left_on) END AS depleted_on,
    sum(units * (left_on - move_date))::DOUBLE / sum(units) AS avg_days_held
FROM moves LEFT JOIN matches USING (move_id) WHERE effect > 0
GROUP BY move_id, product_code, store_code, move_date, effect
