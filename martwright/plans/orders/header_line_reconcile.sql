WITH headers AS (
    SELECT o_orderkey AS order_key, true AS found, try_cast(o_totalprice::VARCHAR AS DECIMAL(12, 2)) AS header_amount
    FROM orders
),
items AS (
    SELECT l_orderkey AS order_key, count(*) AS n, sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2))) AS amount
    FROM lineitem GROUP BY l_orderkey
)
SELECT order_key, coalesce(n, 0) AS line_count, header_amount, coalesce(amount, 0)::DECIMAL(20, 2) AS line_amount,
    (header_amount - line_amount)::DECIMAL(20, 2) AS difference,
    CASE WHEN found IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines' WHEN header_amount IS NULL THEN 'no_amount'
        WHEN difference = 0 THEN 'balanced' ELSE 'unbalanced' END AS match_state
FROM headers FULL JOIN items USING (order_key)
