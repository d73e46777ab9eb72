WITH lines AS (SELECT DISTINCT * FROM till_lines),
till AS (
    SELECT product_code, yearweek(sold_at)::INT AS week_key,
        (sum(quantity_sold) FILTER (quantity_sold > 0))::BIGINT AS units_sold,
        -(sum(quantity_sold) FILTER (quantity_sold < 0))::BIGINT AS units_returned
    FROM lines WHERE quantity_sold <> 0 GROUP BY ALL
),
stock AS (
    SELECT product_code, yearweek(move_date)::INT AS week_key, sum(quantity)::BIGINT AS units_received
    FROM (SELECT DISTINCT * FROM stock_moves) WHERE move_type = 'receipt' AND quantity IS NOT NULL GROUP BY ALL
)
SELECT coalesce(t.product_code, s.product_code) AS product_code, coalesce(t.week_key, s.week_key) AS week_key,
    units_sold, units_returned, units_received
FROM till t FULL JOIN stock s ON t.product_code IS NOT DISTINCT FROM s.product_code AND t.week_key = s.week_key
