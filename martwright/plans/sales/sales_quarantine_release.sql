WITH newcomers AS (
    SELECT * FROM product_extracts ANTI JOIN product_master USING (product_code)
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY extract_date, record_id DESC) = 1
),
products AS (
    SELECT product_code, 'loaded' AS way, NULL::DATE AS released_on, category FROM product_master
    UNION ALL SELECT product_code, 'released', extract_date, category FROM newcomers
),
lines AS (SELECT DISTINCT *, store_code IN (SELECT store_code FROM store_master) AS has_store FROM till_lines)
SELECT strftime(sold_at, '%Y%m')::INT AS month_key,
    coalesce(way, CASE WHEN has_store THEN 'unknown_product' ELSE 'unknown_store' END) AS outcome,
    released_on, category, count(*) AS line_count,
    coalesce(sum(quantity_sold::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(20, 2) AS revenue
FROM lines l LEFT JOIN products p ON p.product_code = CASE WHEN has_store THEN l.product_code END
GROUP BY ALL
