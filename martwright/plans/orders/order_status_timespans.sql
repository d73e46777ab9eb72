WITH winning AS (
    SELECT order_id, event_date, list_position(['ordered', 'paid', 'shipped', 'delivered'], status) AS stage
    FROM order_events WHERE event_date IS NOT NULL AND status IN ('ordered', 'paid', 'shipped', 'delivered')
    QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY event_id DESC) = 1
),
days AS (
    SELECT order_id, greatest(w.event_date, opening.event_date) AS day
    FROM winning w JOIN winning opening USING (order_id) WHERE opening.stage = 1
),
reached AS (
    SELECT order_id, day, max(stage) AS stage FROM days JOIN winning USING (order_id)
    WHERE event_date <= day GROUP BY order_id, day
),
starts AS (SELECT order_id, stage, min(day) AS valid_from FROM reached GROUP BY order_id, stage)
SELECT order_id, ['ordered', 'paid', 'shipped', 'delivered'][stage] AS order_status, valid_from,
    coalesce(lead(valid_from) OVER w, DATE '9999-12-31') AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM starts WHERE valid_from < DATE '9999-12-31' WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)
