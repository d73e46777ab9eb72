WITH messages AS (
    SELECT * FROM order_events WHERE event_date IS NOT NULL AND status IN ('ordered', 'paid', 'shipped', 'delivered')
),
dated AS (
    SELECT order_id,
        max(event_date) FILTER (status = 'ordered') AS ordered, max(event_date) FILTER (status = 'paid') AS paid,
        max(event_date) FILTER (status = 'shipped') AS shipped,
        max(event_date) FILTER (status = 'delivered') AS delivered
    FROM (SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY event_id DESC) = 1)
    GROUP BY order_id
),
daily AS (SELECT bool_and(delivered IS NOT NULL) AS complete FROM dated WHERE ordered IS NOT NULL GROUP BY ordered)
SELECT 'messages' AS table_name, 'has_order_id' AS rule, 'fail' AS action, count(*) AS rows_checked,
    count(*) FILTER (order_id IS NULL) AS rows_failed, (SELECT count(*) FROM messages) AS rows_written
FROM order_events
UNION ALL
SELECT 'messages', 'has_date', 'drop', count(*), count(*) FILTER (event_date IS NULL), (SELECT count(*) FROM messages)
FROM order_events
UNION ALL
SELECT 'messages', 'known_status', 'drop', count(*),
    count(*) FILTER (status NOT IN ('ordered', 'paid', 'shipped', 'delivered')), (SELECT count(*) FROM messages)
FROM order_events
UNION ALL
SELECT 'order_dates', 'was_placed', 'drop', count(*), count(*) FILTER (ordered IS NULL), count(ordered) FROM dated
UNION ALL
SELECT 'order_dates', 'ships_after_order', 'warn', count(*), count(*) FILTER (shipped < ordered), count(ordered)
FROM dated
UNION ALL
SELECT 'daily_orders', 'all_delivered', 'warn', count(*), count(*) FILTER (NOT complete), count(*) FROM daily
