WITH records AS (
    SELECT * FROM product_extracts WHERE product_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_system, extract_date, product_code ORDER BY record_id DESC) = 1
),
steps AS (
    SELECT source_system, extract_date AS newer,
        lag(extract_date) OVER (PARTITION BY source_system ORDER BY extract_date) AS older
    FROM (SELECT DISTINCT source_system, extract_date FROM product_extracts) QUALIFY older IS NOT NULL
),
o AS (SELECT * FROM steps JOIN records USING (source_system) WHERE extract_date = older),
n AS (SELECT * FROM steps JOIN records USING (source_system) WHERE extract_date = newer)
SELECT source_system, newer AS extract_date, product_code,
    CASE WHEN o.record_id IS NULL THEN 'I' WHEN n.record_id IS NULL THEN 'D' ELSE 'U' END AS change_type,
    o.product_name AS old_product_name, n.product_name AS new_product_name,
    o.category AS old_category, n.category AS new_category, o.brand AS old_brand, n.brand AS new_brand
FROM o FULL JOIN n USING (source_system, newer, product_code)
WHERE change_type <> 'U' OR o.product_name IS DISTINCT FROM n.product_name
    OR o.category IS DISTINCT FROM n.category OR o.brand IS DISTINCT FROM n.brand
