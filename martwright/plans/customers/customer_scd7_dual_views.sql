WITH lines AS (SELECT DISTINCT * FROM till_lines),
counted AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
),
latest AS (
    SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY effective_date DESC) = 1
)
SELECT coalesce(CASE WHEN c.op <> 'D' THEN c.segment END, 'Unknown') AS segment_as_was,
    coalesce(CASE WHEN n.op <> 'D' THEN n.segment END, 'Unknown') AS segment_as_is, count(*) AS line_count,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS revenue
FROM lines l ASOF LEFT JOIN counted c ON l.customer_key = c.customer_key AND l.sold_at::DATE >= c.effective_date
    LEFT JOIN latest n ON l.customer_key = n.customer_key
GROUP BY ALL
