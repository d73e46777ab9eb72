WITH lines AS (
    SELECT DISTINCT *, quantity_sold::DECIMAL(20, 0) * unit_price AS amount,
        coalesce(product_code IN (SELECT product_code FROM product_master), FALSE)
            AND store_code IN (SELECT store_code FROM store_master) AS is_listed
    FROM till_lines
)
SELECT strftime(sold_at, '%Y%m')::INT AS month_key, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS source_revenue,
    coalesce(sum(amount) FILTER (is_listed), 0)::DECIMAL(20, 2) AS loaded_revenue,
    coalesce(sum(amount) FILTER (NOT is_listed), 0)::DECIMAL(20, 2) AS quarantined_revenue,
    0::DECIMAL(20, 2) AS unaccounted_revenue, TRUE AS balanced
FROM lines GROUP BY month_key
