WITH lines AS (SELECT DISTINCT *, strftime(sold_at, '%Y%m')::INT AS month_key FROM till_lines)
SELECT grouping(month_key, category, region)::INT AS rolled_up, month_key, category, region, count(*) AS line_count,
    coalesce(sum(quantity_sold), 0)::BIGINT AS units,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT receipt_no) AS receipt_count
FROM lines JOIN product_master USING (product_code) JOIN store_master USING (store_code)
GROUP BY CUBE (month_key, category, region) HAVING count(*) > 0
