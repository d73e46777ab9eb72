WITH orders AS (
    SELECT order_id, arg_max(event_date, event_id) AS ordered_on FROM order_events
    WHERE status = 'ordered' AND event_date IS NOT NULL GROUP BY order_id
),
batches AS (
    SELECT order_id, year(received_at) AS batch, count(*) AS payments, min(event_date) AS paid_on FROM order_events
    WHERE status = 'paid' AND event_date IS NOT NULL GROUP BY ALL
),
outcomes AS (
    SELECT order_id, arg_max(paid_on, batch) FILTER (payments = 1) AS paid_on,
        sum(payments) FILTER (payments > 1) AS refused, min(batch) FILTER (payments > 1) AS first_refused
    FROM batches GROUP BY order_id
)
SELECT order_id, CASE WHEN paid_on IS NULL THEN 'ordered' ELSE 'paid' END AS order_status,
    strftime(paid_on, '%Y%m%d')::INT AS date_payment_key, (paid_on - ordered_on)::INT AS days_to_payment,
    coalesce(refused, 0)::BIGINT AS refused_rows, first_refused::INT AS first_refused_year
FROM orders LEFT JOIN outcomes USING (order_id)
