WITH feeds AS (
    SELECT 'old' AS era, * FROM customer_feed WHERE year(received_at) < 2026
    UNION ALL SELECT 'new', * FROM customer_feed
),
counted AS (
    SELECT * FROM feeds
    QUALIFY row_number() OVER (PARTITION BY era, customer_key, effective_date ORDER BY change_seq DESC) = 1
),
turns AS (
    SELECT era, customer_key, effective_date, CASE WHEN op <> 'D' THEN effective_date END AS valid_from,
        CASE WHEN op <> 'D' THEN segment END AS shown
    FROM counted
    WINDOW w AS (PARTITION BY era, customer_key ORDER BY effective_date)
    QUALIFY op = 'D' OR coalesce(lag(op) OVER w, 'D') = 'D' OR segment IS DISTINCT FROM lag(segment) OVER w
)
SELECT line_id, l.customer_key, o.valid_from AS old_valid_from, o.shown AS old_segment,
    n.valid_from AS new_valid_from, n.shown AS new_segment
FROM (SELECT DISTINCT line_id, customer_key, sold_at::DATE AS day FROM till_lines WHERE year(sold_at) < 2026) l
    ASOF LEFT JOIN (FROM turns WHERE era = 'old') o ON l.customer_key = o.customer_key AND day >= o.effective_date
    ASOF LEFT JOIN (FROM turns WHERE era = 'new') n ON l.customer_key = n.customer_key AND day >= n.effective_date
WHERE o.valid_from IS DISTINCT FROM n.valid_from OR o.shown IS DISTINCT FROM n.shown
