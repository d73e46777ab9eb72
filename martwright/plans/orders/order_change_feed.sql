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
),
states AS (
    SELECT load_year, order_id, {
        'status': CASE WHEN delivered IS NOT NULL THEN 'delivered' WHEN shipped IS NOT NULL THEN 'shipped'
            WHEN paid IS NOT NULL THEN 'paid' ELSE 'ordered' END,
        'ordered': strftime(ordered, '%Y%m%d')::INT, 'paid': strftime(paid, '%Y%m%d')::INT,
        'shipped': strftime(shipped, '%Y%m%d')::INT, 'delivered': strftime(delivered, '%Y%m%d')::INT
    } AS later
    FROM placed
),
paired AS (SELECT *, lag(later) OVER (PARTITION BY order_id ORDER BY load_year) AS earlier FROM states)
SELECT load_year, order_id, CASE WHEN earlier IS NULL THEN 'I' ELSE 'U' END AS change_type,
    earlier.status AS old_order_status, later.status AS new_order_status,
    earlier.ordered AS old_date_ordered_key, later.ordered AS new_date_ordered_key,
    earlier.paid AS old_date_payment_key, later.paid AS new_date_payment_key,
    earlier.shipped AS old_date_shipped_key, later.shipped AS new_date_shipped_key,
    earlier.delivered AS old_date_delivered_key, later.delivered AS new_date_delivered_key
FROM paired WHERE earlier IS DISTINCT FROM later
