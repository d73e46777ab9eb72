WITH lines AS (SELECT DISTINCT * FROM till_lines),
counted AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
),
latest AS (
    SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY effective_date DESC) = 1
),
usual AS (
    SELECT customer_key, store_code AS usual_store FROM lines GROUP BY customer_key, store_code
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY count(*) DESC, store_code) = 1
)
SELECT customer_key, segment, min(sold_at)::DATE AS first_sale_date, max(sold_at)::DATE AS last_sale_date,
    count(DISTINCT receipt_no) AS receipt_count,
    coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS lifetime_revenue, usual_store
FROM latest LEFT JOIN lines USING (customer_key) LEFT JOIN usual USING (customer_key)
WHERE op <> 'D' GROUP BY ALL
