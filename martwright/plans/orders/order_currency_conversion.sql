WITH headers AS (
    SELECT * FROM order_events WHERE status = 'ordered'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id DESC) = 1
),
priced AS (
    SELECT order_id, currency, event_date, (coalesce(freight, 0)
        + coalesce(list_sum([item.quantity * item.unit_price::DECIMAL(20, 2) FOR item IN order_lines]), 0)
    )::DECIMAL(20, 2) AS local_amount
    FROM headers
),
rated AS (
    SELECT order_id, p.currency, local_amount, rate_date,
        (CASE WHEN p.currency = 'USD' THEN 1 ELSE r.usd_rate END)::DECIMAL(12, 6) AS usd_rate
    FROM priced p LEFT JOIN fx_rates r
        ON r.currency = p.currency AND r.currency <> 'USD' AND r.usd_rate IS NOT NULL AND rate_date <= event_date
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rate_date DESC, rate_id DESC) = 1
)
SELECT *, round(local_amount * usd_rate, 2)::DECIMAL(26, 2) AS usd_amount FROM rated
