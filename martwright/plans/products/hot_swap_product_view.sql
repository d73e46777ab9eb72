WITH lines AS (SELECT DISTINCT * FROM till_lines),
newest AS (SELECT * FROM product_extracts QUALIFY extract_date = max(extract_date) OVER (PARTITION BY source_system)),
variants AS (
    SELECT 'master' AS variant, product_code, category, true AS found FROM product_master
    UNION ALL
    SELECT source_system, product_code, category, true FROM newest WHERE source_system IN ('depot', 'web')
    QUALIFY row_number() OVER (PARTITION BY source_system, product_code ORDER BY record_id DESC) = 1
),
sales AS (
    SELECT *, unnest(['master', 'depot', 'web']) AS variant FROM lines SEMI JOIN product_master USING (product_code)
)
SELECT variant, found IS NOT NULL AS is_listed, category, count(DISTINCT product_code) AS product_count,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS revenue
FROM sales LEFT JOIN variants USING (variant, product_code) GROUP BY ALL
