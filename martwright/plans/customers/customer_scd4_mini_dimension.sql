WITH lines AS (SELECT DISTINCT * FROM till_lines),
counted AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
),
sales AS (
    SELECT c.change_seq, l.line_id, l.quantity_sold, l.unit_price
    FROM lines l ASOF LEFT JOIN counted c ON l.customer_key = c.customer_key AND l.sold_at::DATE >= c.effective_date
)
SELECT
    CASE WHEN income IS NULL THEN 'unknown' WHEN income < 30000 THEN 'low' WHEN income < 70000 THEN 'middle'
        ELSE 'high' END AS income_band,
    CASE WHEN credit_score IS NULL THEN 'unknown' WHEN credit_score < 580 THEN 'poor'
        WHEN credit_score < 740 THEN 'fair' ELSE 'good' END AS credit_band,
    count(line_id) AS line_count,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS revenue
FROM counted LEFT JOIN sales USING (change_seq) WHERE op <> 'D' GROUP BY ALL
