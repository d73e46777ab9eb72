WITH headers AS (
    SELECT * FROM order_events WHERE status = 'ordered'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id DESC) = 1
),
items AS (
    SELECT order_id, freight, unnest(order_lines) AS item, generate_subscripts(order_lines, 1)::INT AS line_no
    FROM headers WHERE freight IS NOT NULL
),
valued AS (
    SELECT *, (abs(freight) * 100)::HUGEINT AS cents,
        greatest(item.quantity::HUGEINT * (item.unit_price * 100)::HUGEINT, 0) AS worth
    FROM items
),
weighed AS (SELECT *, CASE WHEN max(worth) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE worth END AS w FROM valued),
split AS (
    SELECT *, cents * w // sum(w) OVER o AS base, cents * w % sum(w) OVER o AS rest
    FROM weighed WINDOW o AS (PARTITION BY order_id)
),
topped AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, line_no)
        <= cents - sum(base) OVER (PARTITION BY order_id) AS extra
    FROM split
)
SELECT order_id, line_no, item.product_code AS product_code,
    ((sign(freight) * (base + extra::INT))::BIGINT * 0.01)::DECIMAL(10, 2) AS allocated_freight
FROM topped
UNION ALL
SELECT order_id, 0, NULL, freight FROM headers WHERE freight IS NOT NULL AND coalesce(len(order_lines), 0) = 0
