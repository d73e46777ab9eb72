WITH counted AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
)
SELECT customer_key, effective_date AS first_date, segment AS original_segment, city AS original_city,
    credit_score AS original_credit_score
FROM counted WHERE op <> 'D'
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY effective_date) = 1
