WITH winning AS (
    SELECT * FROM (SELECT DISTINCT year(received_at)::INT AS load_year FROM order_events)
    JOIN order_events ON year(received_at) <= load_year
    WHERE event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_year, order_id, status ORDER BY event_id DESC) = 1
),
placed AS (
    SELECT load_year, order_id,
        max(event_date) FILTER (status = 'ordered') AS ordered, max(event_date) FILTER (status = 'paid') AS paid,
        max(event_date) FILTER (status = 'shipped') AS shipped,
        max(event_date) FILTER (status = 'delivered') AS delivered
    FROM winning GROUP BY load_year, order_id HAVING ordered IS NOT NULL
)
SELECT load_year, order_id,
    CASE WHEN delivered IS NOT NULL THEN 'delivered' WHEN shipped IS NOT NULL THEN 'shipped'
        WHEN paid IS NOT NULL THEN 'paid' ELSE 'ordered' END AS order_status,
    strftime(ordered, '%Y%m%d')::INT AS date_ordered_key, strftime(paid, '%Y%m%d')::INT AS date_payment_key,
    strftime(shipped, '%Y%m%d')::INT AS date_shipped_key, strftime(delivered, '%Y%m%d')::INT AS date_delivered_key
FROM placed
