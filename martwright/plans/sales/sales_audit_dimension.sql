WITH lines AS (SELECT DISTINCT * FROM till_lines)
SELECT uploaded_at::DATE AS load_date, uploaded_at > sold_at + INTERVAL 24 HOUR AS is_late,
    p.product_code IS NULL OR s.store_code IS NULL AS has_unknown_code,
    quantity_sold IS NULL OR unit_price IS NULL AS has_missing_measure, count(*) AS line_count,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS revenue
FROM lines LEFT JOIN product_master p USING (product_code) LEFT JOIN store_master s USING (store_code) GROUP BY ALL
