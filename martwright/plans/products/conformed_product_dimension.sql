WITH records AS (
    SELECT 0 AS priority, 0 AS record_id, product_code AS raw_code, product_name, category, brand FROM product_master
    UNION ALL
    SELECT CASE source_system WHEN 'depot' THEN 1 ELSE 2 END, record_id, product_code, product_name, category, brand
    FROM product_extracts WHERE source_system IN ('depot', 'web')
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY source_system)
),
cleaned AS (
    SELECT priority, row_number() OVER (ORDER BY priority, record_id DESC, raw_code) AS place,
        translate(trim(raw_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product_code,
        nullif(trim(product_name, ' '), '') AS name, nullif(trim(category, ' '), '') AS category,
        nullif(trim(brand, ' '), '') AS brand
    FROM records
)
SELECT product_code, arg_min(name, place) AS product_name, arg_min(category, place) AS category,
    arg_min(brand, place) AS brand, count(DISTINCT priority)::INT AS source_count,
    count(DISTINCT name) > 1 AS name_conflict
FROM cleaned WHERE product_code <> '' GROUP BY product_code
