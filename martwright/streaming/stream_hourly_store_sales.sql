WITH lines AS (SELECT DISTINCT *, uploaded_at > sold_at + INTERVAL 24 HOUR AS late FROM till_lines)
SELECT store_code, date_trunc('hour', sold_at) AS window_start, count(*) FILTER (NOT late) AS line_count,
    coalesce(sum(quantity_sold) FILTER (NOT late), 0)::BIGINT AS units,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)) FILTER (NOT late), 0)::DECIMAL(20, 2) AS revenue,
    count(*) FILTER (late) AS late_lines
FROM lines GROUP BY ALL
