WITH lines AS (SELECT DISTINCT * FROM till_lines)
SELECT strftime(sold_at, '%Y%m')::INT AS month_key, category, region, count(*) AS line_count,
    coalesce(sum(quantity_sold), 0)::BIGINT AS total_units,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS total_revenue
FROM lines JOIN product_master USING (product_code) JOIN store_master USING (store_code) GROUP BY ALL
