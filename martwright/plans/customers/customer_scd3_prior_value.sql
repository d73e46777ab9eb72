WITH counted AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
),
paired AS (
    SELECT *, lag(segment) OVER w AS earlier, row_number() OVER w AS place, lead(op) OVER w IS NULL AS is_last
    FROM counted WHERE op <> 'D'
    WINDOW w AS (PARTITION BY customer_key ORDER BY effective_date)
),
last_move AS (
    SELECT * FROM paired WHERE place > 1 AND segment IS DISTINCT FROM earlier
    QUALIFY place = max(place) OVER (PARTITION BY customer_key)
)
SELECT customer_key, p.segment AS current_segment, m.earlier AS prior_segment, m.effective_date AS changed_on
FROM paired p LEFT JOIN last_move m USING (customer_key) WHERE p.is_last
