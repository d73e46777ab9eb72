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
SELECT order_id,
    CASE WHEN delivered IS NOT NULL THEN 'delivered' WHEN shipped IS NOT NULL THEN 'shipped'
        WHEN paid IS NOT NULL THEN 'paid' ELSE 'ordered' END AS order_status,
    coalesce(delivered, shipped, paid, ordered) AS status_date, (paid - ordered)::INT AS payment_days,
    (shipped - paid)::INT AS shipping_days, (delivered - shipped)::INT AS delivery_days,
    CASE WHEN delivered IS NULL THEN ((SELECT max(event_date) FROM order_events) - status_date)::INT END AS days_waiting
FROM placed ORDER BY order_id
