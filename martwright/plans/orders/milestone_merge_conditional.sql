WITH placed AS (
    SELECT order_id, arg_max(event_date, event_id) AS ordered FROM order_events
    WHERE status = 'ordered' AND event_date IS NOT NULL GROUP BY order_id
),
updates AS (
    SELECT order_id, status, CASE WHEN status = 'paid' THEN event_date END AS paid,
        CASE WHEN status = 'shipped' THEN event_date END AS shipped
    FROM order_events WHERE status NOT IN ('ordered', 'delivered') AND event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id DESC) = 1
)
SELECT order_id, CASE WHEN status IN ('paid', 'shipped') THEN status ELSE 'ordered' END AS order_status,
    strftime(ordered, '%Y%m%d')::INT AS date_ordered_key, strftime(paid, '%Y%m%d')::INT AS date_payment_key,
    strftime(shipped, '%Y%m%d')::INT AS date_shipped_key, (paid - ordered)::INT AS days_to_payment,
    (shipped - ordered)::INT AS days_to_ship
FROM placed LEFT JOIN updates USING (order_id)
