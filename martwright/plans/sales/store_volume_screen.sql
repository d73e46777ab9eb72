WITH counts AS (
    SELECT store_code, sold_at::DATE AS sale_date, count(DISTINCT line_id) AS line_count, count(*) AS received
    FROM till_lines GROUP BY ALL
),
calendar AS (
    SELECT store_code,
        unnest(generate_series(min(sale_date), (SELECT max(sale_date) FROM counts), INTERVAL 1 DAY))::DATE AS sale_date
    FROM counts GROUP BY store_code
),
days AS (
    SELECT store_code, sale_date, coalesce(line_count, 0) AS n, coalesce(received, 0) AS received
    FROM calendar LEFT JOIN counts USING (store_code, sale_date)
),
probes AS (SELECT *, sale_date - 7 * unnest(range(1, 9))::INT AS earlier_date FROM days),
judged AS (
    SELECT p.store_code, p.sale_date, p.n AS line_count, p.received AS rows_received, avg(e.n) AS usual_lines,
        count(e.n) = 8 AND (p.n - avg(e.n)) ^ 2 > 9 * greatest(avg(e.n * e.n) - avg(e.n) ^ 2, avg(e.n), 1) AS unusual
    FROM probes p LEFT JOIN days e ON e.store_code = p.store_code AND e.sale_date = p.earlier_date
    GROUP BY p.store_code, p.sale_date, p.n, p.received
)
SELECT * EXCLUDE (unusual),
    CASE WHEN NOT unusual THEN 'resent' WHEN line_count = 0 THEN 'silent'
        WHEN line_count < usual_lines THEN 'low' ELSE 'high' END AS finding
FROM judged
WHERE unusual OR (line_count > 0 AND rows_received - line_count >= least(line_count, greatest(line_count / 2, 3)))
