WITH winning AS (
    SELECT * FROM order_events
    WHERE event_date IS NOT NULL AND (status <> 'ordered' OR product_code IN (SELECT product_code FROM product_master))
    QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY event_id DESC) = 1
),
placed AS (
    SELECT order_id, max(customer_key) FILTER (status = 'ordered') AS customer_key,
        max(product_code) FILTER (status = 'ordered') AS product_code,
        max(event_date) FILTER (status = 'ordered') AS ordered, max(event_date) FILTER (status = 'paid') AS paid,
        max(event_date) FILTER (status = 'shipped') AS shipped,
        max(event_date) FILTER (status = 'delivered') AS delivered
    FROM winning GROUP BY order_id HAVING ordered IS NOT NULL
)
SELECT order_id, customer_key, product_code,
    strftime(ordered, '%Y%m%d')::INT AS date_ordered_key, strftime(paid, '%Y%m%d')::INT AS date_payment_key,
    strftime(shipped, '%Y%m%d')::INT AS date_shipped_key, strftime(delivered, '%Y%m%d')::INT AS date_delivered_key,
    (paid - ordered)::INT AS days_to_payment, (shipped - ordered)::INT AS days_to_ship,
    (delivered - ordered)::INT AS days_to_deliver,
    CASE WHEN delivered IS NOT NULL THEN 'delivered' WHEN shipped IS NOT NULL THEN 'shipped'
        WHEN paid IS NOT NULL THEN 'paid' ELSE 'ordered' END AS order_status
FROM placed
