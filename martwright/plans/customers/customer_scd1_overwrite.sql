WITH counted AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
),
latest AS (
    SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY effective_date DESC) = 1
)
SELECT customer_key, c.customer_name, c.segment, c.city, c.effective_date AS updated_on, l.op = 'D' AS is_deleted
FROM counted c JOIN latest l USING (customer_key) WHERE c.op <> 'D'
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY c.effective_date DESC) = 1
