WITH lines AS (
    SELECT DISTINCT *, uploaded_at > sold_at + INTERVAL 24 HOUR AS late,
        coalesce(quantity_sold * unit_price::DECIMAL(20, 2), 0) AS amount
    FROM till_lines
)
SELECT strftime(sold_at, '%Y%m%d')::INT AS date_key, store_code,
    (sum(amount) FILTER (NOT late))::DECIMAL(20, 2) AS first_revenue, sum(amount)::DECIMAL(20, 2) AS final_revenue,
    count(*) AS line_count, count(*) FILTER (late) AS late_lines, bool_or(late) AS restated
FROM lines GROUP BY ALL
