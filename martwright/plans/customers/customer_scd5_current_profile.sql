WITH counted AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
),
latest AS (
    SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY effective_date DESC) = 1
),
banded AS (
    SELECT customer_key, change_seq, customer_name,
        CASE WHEN income IS NULL THEN 'unknown' WHEN income < 30000 THEN 'low' WHEN income < 70000 THEN 'middle'
            ELSE 'high' END AS income_band,
        CASE WHEN credit_score IS NULL THEN 'unknown' WHEN credit_score < 580 THEN 'poor'
            WHEN credit_score < 740 THEN 'fair' ELSE 'good' END AS credit_band
    FROM counted WHERE op <> 'D'
),
held AS (SELECT customer_key, count(DISTINCT (income_band, credit_band))::INT AS profiles_held FROM banded GROUP BY 1)
SELECT customer_key, customer_name, income_band, credit_band, profiles_held
FROM banded JOIN held USING (customer_key) WHERE change_seq IN (SELECT change_seq FROM latest)
