WITH lines AS (SELECT DISTINCT * FROM till_lines)
SELECT category, sum(quantity_sold)::BIGINT AS total_units,
    sum(quantity_sold * unit_price::DECIMAL(20, 2))::DECIMAL(20, 2) AS total_revenue
FROM lines JOIN product_master USING (product_code) JOIN store_master USING (store_code)
GROUP BY category
ORDER BY total_revenue DESC NULLS LAST
