WITH headers AS (
    SELECT * FROM order_events WHERE status = 'ordered'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id DESC) = 1
)
SELECT strftime(event_date, '%Y%m')::INT AS month_key, currency, service_level, count(*) AS order_count,
    count(*) FILTER (coalesce(len(order_lines), 0) = 0) AS orders_without_lines,
    coalesce(sum(freight), 0)::DECIMAL(20, 2) AS freight, coalesce(sum(len(order_lines)), 0)::BIGINT AS line_count,
    coalesce(sum(list_sum([item.quantity FOR item IN order_lines])), 0)::BIGINT AS units,
    coalesce(sum(list_sum([item.quantity * item.unit_price::DECIMAL(20, 2) FOR item IN order_lines])), 0)
        ::DECIMAL(20, 2) AS line_amount
FROM headers GROUP BY 1, 2, 3
