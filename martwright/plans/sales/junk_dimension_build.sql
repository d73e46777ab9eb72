WITH lines AS (SELECT DISTINCT * FROM till_lines)
SELECT payment_type, channel, gift_wrap, count(*) AS line_count,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS revenue
FROM lines GROUP BY ALL
