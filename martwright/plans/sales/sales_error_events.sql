WITH lines AS (SELECT DISTINCT * FROM till_lines),
failures AS (
    SELECT line_id, 'missing_product' AS rule, 'drop' AS action FROM lines WHERE product_code IS NULL
    UNION ALL
    SELECT line_id, 'unknown_product', 'drop' FROM lines ANTI JOIN product_master USING (product_code)
    WHERE product_code IS NOT NULL
    UNION ALL SELECT line_id, 'unknown_store', 'drop' FROM lines ANTI JOIN store_master USING (store_code)
    UNION ALL SELECT line_id, 'missing_measure', 'drop' FROM lines WHERE quantity_sold IS NULL OR unit_price IS NULL
    UNION ALL SELECT line_id, 'negative_price', 'drop' FROM lines WHERE unit_price < 0
    UNION ALL SELECT line_id, 'zero_quantity', 'warn' FROM lines WHERE quantity_sold = 0
    UNION ALL SELECT line_id, 'clock_ahead', 'warn' FROM lines WHERE sold_at > uploaded_at
)
SELECT *, bool_or(action = 'drop') OVER (PARTITION BY line_id) AS quarantined FROM failures
