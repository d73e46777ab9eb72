WITH lines AS (SELECT DISTINCT * FROM till_lines),
daily AS (
    SELECT strftime(sold_at, '%Y%m%d')::INT AS date_key, product_code, store_code,
        try_cast(sum(quantity_sold) AS INT) AS units,
        try_cast(sum(quantity_sold * unit_price::DECIMAL(20, 2)) AS DECIMAL(10, 2)) AS amount
    FROM lines JOIN product_master USING (product_code) JOIN store_master USING (store_code) GROUP BY ALL
)
SELECT date_key, product_code, store_code, units AS quantity_sold,
    -- The quotient in whole cents, with halves away from zero.
    (sign(amount) * sign(units) * (((abs(amount) * 200)::BIGINT + abs(units::BIGINT))
        // nullif(2 * abs(units::BIGINT), 0)) * 0.01)::DECIMAL(10, 2) AS unit_price,
    amount AS sales_amount
FROM daily
