WITH lines AS (SELECT DISTINCT * FROM till_lines),
products AS (
    SELECT product_code, coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0) AS revenue
    FROM product_master LEFT JOIN lines USING (product_code) GROUP BY product_code
),
links AS (
    SELECT product_code, entry.supplier_code AS supplier_code,
        sum(entry.share) / sum(sum(entry.share)) OVER (PARTITION BY product_code) AS weight
    FROM (SELECT product_code, unnest(suppliers) AS entry FROM product_master)
    WHERE entry.supplier_code IS NOT NULL AND entry.share > 0 GROUP BY 1, 2
)
SELECT supplier_code, count(*) AS product_count, sum(revenue::DOUBLE * coalesce(weight, 1)) AS weighted_revenue,
    sum(revenue)::DECIMAL(20, 2) AS impact_revenue
FROM products LEFT JOIN links USING (product_code) GROUP BY supplier_code
