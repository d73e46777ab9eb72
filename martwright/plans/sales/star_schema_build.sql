WITH lines AS (SELECT DISTINCT * FROM till_lines),
daily AS (
    SELECT sold_at::DATE AS day, product_code, store_code, category, region,
        try_cast(sum(quantity_sold) AS INT) AS units,
        try_cast(sum(quantity_sold * unit_price::DECIMAL(20, 2)) AS DECIMAL(10, 2)) AS amount
    FROM lines JOIN product_master USING (product_code) JOIN store_master USING (store_code) GROUP BY ALL
)
SELECT monthname(day) AS month_name, category, region, sum(units)::BIGINT AS total_units,
    sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM daily GROUP BY ALL ORDER BY total_revenue DESC NULLS LAST
