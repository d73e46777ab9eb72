WITH unlisted AS (
    SELECT product_code, min(sold_at) AS first_sold_at, count(DISTINCT line_id) AS line_count
    FROM till_lines ANTI JOIN product_master USING (product_code) WHERE product_code IS NOT NULL GROUP BY product_code
),
details AS (
    SELECT * FROM product_extracts QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY record_id DESC) = 1
)
SELECT product_code, first_sold_at, line_count, product_name, category, brand, record_id IS NULL AS still_inferred
FROM unlisted LEFT JOIN details USING (product_code)
