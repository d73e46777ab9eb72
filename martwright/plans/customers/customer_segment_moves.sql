WITH counted AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
),
paired AS (
    SELECT *, op <> 'D' AS is_there, coalesce(lag(op) OVER w <> 'D', FALSE) AS was_there, lag(segment) OVER w AS earlier
    FROM counted WINDOW w AS (PARTITION BY customer_key ORDER BY effective_date)
)
SELECT date_trunc('quarter', effective_date)::DATE AS quarter_start,
    CASE WHEN NOT was_there THEN 'I' WHEN NOT is_there THEN 'D' ELSE 'U' END AS change_type,
    CASE WHEN was_there THEN earlier END AS old_segment, CASE WHEN is_there THEN segment END AS new_segment,
    count(*) AS moves
FROM paired WHERE is_there <> was_there OR (is_there AND segment IS DISTINCT FROM earlier) GROUP BY ALL
