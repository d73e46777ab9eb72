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
)
SELECT strftime(ordered, '%Y%m')::INT AS month_key, service_level, count(*) AS order_count, count(paid) AS paid_count,
    count(shipped) AS shipped_count, count(delivered) AS delivered_count, avg(paid - ordered) AS avg_days_to_payment,
    avg(shipped - ordered) AS avg_days_to_ship, avg(delivered - ordered) AS avg_days_to_deliver
FROM placed GROUP BY ALL
