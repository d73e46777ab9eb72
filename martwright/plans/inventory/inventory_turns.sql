WITH moves AS (
    SELECT DISTINCT *,
        coalesce(quantity::BIGINT, 0)
            * CASE move_type WHEN 'receipt' THEN 1 WHEN 'adjust' THEN 1 WHEN 'sale' THEN -1 ELSE 0 END AS on_hand
    FROM stock_moves
),
days AS (
    SELECT product_code,
        unnest(generate_series(min(move_date), (SELECT max(move_date) FROM moves), INTERVAL 1 DAY))::DATE AS move_date
    FROM moves GROUP BY product_code
),
balances AS (
    SELECT product_code, move_date, sum(quantity) FILTER (move_type = 'sale') AS sold,
        sum(sum(on_hand)) OVER (PARTITION BY product_code ORDER BY move_date) AS balance
    FROM days LEFT JOIN moves USING (product_code, move_date) GROUP BY product_code, move_date
)
SELECT product_code, date_trunc('quarter', move_date)::DATE AS quarter_start, count(*)::INT AS day_count,
    coalesce(sum(sold), 0)::BIGINT AS units_sold, avg(balance) AS avg_on_hand,
    arg_max(balance, move_date)::BIGINT AS closing_on_hand,
    CASE WHEN avg_on_hand > 0 THEN units_sold / avg_on_hand END AS turns,
    CASE WHEN units_sold > 0 THEN closing_on_hand * day_count / units_sold END AS days_of_supply
FROM balances GROUP BY 1, 2
