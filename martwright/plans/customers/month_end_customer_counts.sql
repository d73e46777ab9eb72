WITH counted AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
),
states AS (
    SELECT *, lead(effective_date) OVER (PARTITION BY customer_key ORDER BY effective_date) AS ends FROM counted
),
months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(effective_date)), max(effective_date), INTERVAL 1 MONTH))) AS month_end
    FROM customer_feed
)
SELECT month_end, segment, count(*) AS customer_count, avg(credit_score) AS avg_credit_score
FROM months JOIN states ON effective_date <= month_end AND (ends IS NULL OR month_end < ends)
WHERE op <> 'D' GROUP BY ALL
