WITH candidates AS (
    SELECT product_code, product_name, category, brand, NULL AS extract_date, NULL AS record_id FROM product_master
    UNION ALL
    SELECT product_code, product_name, category, brand, extract_date, record_id FROM product_extracts
    WHERE source_system = 'depot' AND product_code IS NOT NULL
)
SELECT product_code, c.product_name, c.category, c.brand,
    CASE WHEN m.product_code IS NULL THEN 'inserted'
        WHEN c.product_name IS DISTINCT FROM m.product_name OR c.category IS DISTINCT FROM m.category
            OR c.brand IS DISTINCT FROM m.brand THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM candidates c LEFT JOIN product_master m USING (product_code)
QUALIFY row_number() OVER (PARTITION BY c.product_code ORDER BY extract_date DESC NULLS LAST, record_id DESC) = 1
