SELECT customer_key, change_seq, customer_name, segment, city, income, credit_score
FROM customer_feed
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY change_seq DESC) = 1 AND op <> 'D'
