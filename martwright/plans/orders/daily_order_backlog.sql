WITH winning AS (
    SELECT * FROM order_events WHERE event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY event_id DESC) = 1
),
placed AS (
    SELECT order_id, max(service_level) FILTER (status = 'ordered') AS service_level,
        max(event_date) FILTER (status = 'ordered') AS ordered, max(event_date) FILTER (status = 'paid') AS paid,
        max(event_date) FILTER (status = 'shipped') AS shipped,
        max(event_date) FILTER (status = 'delivered') AS delivered
    FROM winning GROUP BY order_id HAVING ordered IS NOT NULL
),
stays AS (
    SELECT ordered, CASE WHEN coalesce(shipped, delivered) IS NOT NULL
        THEN greatest(ordered, least(shipped, delivered)) END AS gone
    FROM placed
),
days AS (
    SELECT unnest(generate_series(min(ordered), max(greatest(ordered, gone)), INTERVAL 1 DAY))::DATE AS day FROM stays
)
SELECT day AS snapshot_date, count(*) FILTER (ordered = day) AS orders_in, count(*) FILTER (gone = day) AS orders_out,
    count(*) FILTER (gone IS NULL OR gone > day) AS backlog,
    avg(day - ordered) FILTER (gone IS NULL OR gone > day) AS avg_age_days
FROM days JOIN stays ON ordered <= day GROUP BY day
