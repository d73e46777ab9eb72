WITH lines AS (SELECT DISTINCT * FROM till_lines),
monthly AS (
    SELECT store_code, year(sold_at) AS y, month(sold_at) AS m,
        coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS revenue
    FROM lines GROUP BY ALL
)
SELECT store_code, (a.y * 100 + a.m)::INT AS month_key, a.revenue,
    (sum(b.revenue) FILTER (b.y = a.y AND b.m <= a.m))::DECIMAL(20, 2) AS revenue_ytd,
    (sum(b.revenue) FILTER (b.y = a.y - 1 AND b.m = a.m))::DECIMAL(20, 2) AS prior_revenue,
    (sum(b.revenue) FILTER (b.y = a.y - 1 AND b.m <= a.m))::DECIMAL(20, 2) AS prior_revenue_ytd,
    CASE WHEN prior_revenue_ytd > 0
        THEN (revenue_ytd - prior_revenue_ytd)::DOUBLE / prior_revenue_ytd::DOUBLE END AS ytd_growth
FROM monthly a JOIN monthly b USING (store_code) GROUP BY store_code, a.y, a.m, a.revenue
