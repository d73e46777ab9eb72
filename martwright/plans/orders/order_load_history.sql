WITH messages AS (
    SELECT *, date_trunc('quarter', received_at)::DATE AS load_start,
        event_date IS NOT NULL AND status IN ('ordered', 'paid', 'shipped', 'delivered') AS usable
    FROM order_events
),
inserts AS (SELECT order_id, min(load_start) AS inserted FROM messages WHERE usable AND status = 'ordered' GROUP BY 1)
SELECT (row_number() OVER (ORDER BY load_start))::INT AS version, load_start,
    CASE WHEN version = 1 THEN 'INSERT' ELSE 'MERGE' END AS operation, count(*) AS rows_read,
    count(*) FILTER (NOT usable) AS rows_rejected,
    (SELECT count(*) FROM inserts WHERE inserted = load_start) AS orders_inserted,
    count(DISTINCT order_id) FILTER (usable AND inserted < load_start) AS orders_updated,
    count(*) FILTER (usable AND (inserted IS NULL OR inserted > load_start)) AS rows_unmatched,
    (SELECT count(*) FROM inserts WHERE inserted <= load_start) AS table_rows
FROM messages LEFT JOIN inserts USING (order_id) GROUP BY load_start
