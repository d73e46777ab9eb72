WITH moves AS (
    SELECT DISTINCT *,
        coalesce(quantity::BIGINT, 0)
            * CASE move_type WHEN 'receipt' THEN 1 WHEN 'adjust' THEN 1 WHEN 'sale' THEN -1 ELSE 0 END AS on_hand
    FROM stock_moves
),
listed AS (SELECT * FROM moves JOIN product_master USING (product_code) JOIN store_master USING (store_code)),
weeks AS (
    SELECT product_code, unnest(generate_series(
        date_trunc('week', min(move_date)), (SELECT max(move_date) FROM moves), INTERVAL 7 DAY))::DATE AS monday
    FROM listed GROUP BY product_code
),
balances AS (
    SELECT product_code, monday, sum(on_hand)::BIGINT AS balance
    FROM weeks JOIN listed USING (product_code) WHERE move_date <= monday + 6 GROUP BY ALL
)
SELECT product_code, count(*) AS week_count, avg(balance) AS avg_on_hand, min(balance) AS min_on_hand,
    max(balance) AS max_on_hand, arg_max(balance, monday) AS closing_on_hand
FROM balances GROUP BY product_code
