WITH orders AS (
    SELECT * FROM order_events WHERE status = 'ordered' AND event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id DESC) = 1
),
lines AS (
    SELECT 'store' AS sales_source, sold_at::DATE AS day, customer_key, 'USD' AS currency,
        quantity_sold::DECIMAL(20, 0) * unit_price AS amount
    FROM (SELECT DISTINCT * FROM till_lines)
    UNION ALL
    SELECT 'web', event_date, customer_key, currency, item.quantity::DECIMAL(20, 0) * item.unit_price
    FROM (SELECT *, unnest(order_lines) AS item FROM orders)
),
rates AS (
    FROM fx_rates WHERE usd_rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY rate_id DESC) = 1
),
states AS (
    FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
),
rated AS (
    SELECT l.*, CASE WHEN l.currency = 'USD' THEN 1 ELSE usd_rate END::DECIMAL(12, 6) AS rate,
        CASE WHEN op <> 'D' THEN segment END AS segment
    FROM lines l
    ASOF LEFT JOIN rates r ON r.currency = l.currency AND day >= rate_date
    ASOF LEFT JOIN states s ON s.customer_key = l.customer_key AND day >= effective_date
)
SELECT strftime(day, '%Y%m')::INT AS month_key, sales_source, segment, count(*) AS line_count,
    count(*) - count(rate) AS unconverted_lines,
    coalesce(sum(round(amount * rate, 2)), 0)::DECIMAL(28, 2) AS usd_revenue
FROM rated GROUP BY ALL
