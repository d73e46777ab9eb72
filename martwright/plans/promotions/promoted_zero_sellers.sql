WITH lines AS (
    SELECT DISTINCT * FROM till_lines SEMI JOIN store_master USING (store_code) WHERE sold_at::DATE = DATE '2026-06-17'
)
SELECT product_code, product_name,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS sales_during_promo,
    count(line_id) > 0 AS had_lines
FROM product_master LEFT JOIN lines USING (product_code)
WHERE product_code IN (SELECT product_code FROM promo_calendar WHERE DATE '2026-06-17' BETWEEN start_date AND end_date)
GROUP BY product_code, product_name HAVING sales_during_promo = 0
