WITH lines AS (SELECT DISTINCT * FROM till_lines)
SELECT receipt_no, min(sold_at) AS sold_at, count(*) AS line_count, count(DISTINCT product_code) AS product_count,
    coalesce(sum(quantity_sold), 0)::BIGINT AS units,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS amount,
    count(*) FILTER (quantity_sold < 0) > 0 AS has_return
FROM lines GROUP BY receipt_no
