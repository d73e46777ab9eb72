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
SELECT order_id, CASE WHEN paid IS NULL THEN 'ordered' ELSE 'paid' END AS order_status,
    strftime(ordered, '%Y%m%d')::INT AS date_ordered_key, strftime(paid, '%Y%m%d')::INT AS date_payment_key,
    (paid - ordered)::INT AS days_to_payment
FROM placed
