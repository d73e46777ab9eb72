WITH lines AS (SELECT DISTINCT *, date_trunc('month', sold_at) AS month FROM till_lines),
months AS (
    SELECT product_code, unnest(generate_series(min(month), (SELECT max(month) FROM lines), INTERVAL 1 MONTH)) AS month
    FROM lines WHERE product_code IS NOT NULL GROUP BY product_code
),
monthly AS (
    SELECT product_code, month, coalesce(sum(quantity_sold), 0)::BIGINT AS units,
        coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS revenue
    FROM months LEFT JOIN lines USING (product_code, month) GROUP BY ALL
)
SELECT product_code, strftime(month, '%Y%m')::INT AS month_key, units, revenue,
    (sum(units) OVER w)::BIGINT AS units_ytd, (sum(revenue) OVER w)::DECIMAL(20, 2) AS revenue_ytd
FROM monthly WINDOW w AS (PARTITION BY product_code, year(month) ORDER BY month)
