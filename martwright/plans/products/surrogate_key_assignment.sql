WITH sightings AS (
    SELECT product_code, 0 AS load_no FROM product_master
    UNION ALL
    SELECT product_code, dense_rank() OVER (ORDER BY extract_date) FROM product_extracts
)
SELECT product_code, row_number() OVER (ORDER BY min(load_no), product_code) AS product_key,
    min(load_no)::INT AS load_no
FROM sightings WHERE product_code IS NOT NULL GROUP BY product_code
