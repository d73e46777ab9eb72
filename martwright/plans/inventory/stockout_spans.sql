WITH moves AS (
    SELECT DISTINCT *,
        coalesce(quantity::BIGINT, 0)
            * CASE move_type WHEN 'receipt' THEN 1 WHEN 'adjust' THEN 1 WHEN 'sale' THEN -1 ELSE 0 END AS on_hand
    FROM stock_moves
),
days AS (
    SELECT product_code, store_code,
        unnest(generate_series(min(move_date), (SELECT max(move_date) FROM moves), INTERVAL 1 DAY))::DATE AS move_date
    FROM moves GROUP BY product_code, store_code
),
balances AS (
    SELECT product_code, store_code, move_date,
        sum(sum(on_hand)) OVER (PARTITION BY product_code, store_code ORDER BY move_date) AS balance
    FROM days LEFT JOIN moves USING (product_code, store_code, move_date) GROUP BY 1, 2, 3
),
runs AS (
    SELECT *, count(*) FILTER (balance > 0) OVER (PARTITION BY product_code, store_code ORDER BY move_date) AS run
    FROM balances
)
SELECT product_code, store_code, min(move_date) AS start_date,
    nullif(max(move_date), (SELECT max(move_date) FROM moves)) + 1 AS restocked_on, count(*)::INT AS days_out,
    min(balance)::BIGINT AS lowest_balance
FROM runs WHERE run > 0 AND balance <= 0 GROUP BY product_code, store_code, run
