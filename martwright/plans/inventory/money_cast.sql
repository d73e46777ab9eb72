SELECT DISTINCT move_id, try_cast(sale_value::VARCHAR AS DECIMAL(10, 2)) AS amount,
    CASE WHEN sale_value IS NULL THEN 'missing' WHEN NOT isfinite(sale_value) THEN 'not_finite'
        WHEN amount IS NULL THEN 'overflow' ELSE 'ok' END AS cast_state
FROM stock_moves WHERE move_type = 'sale'
