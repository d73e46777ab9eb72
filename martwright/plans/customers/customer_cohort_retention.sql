WITH lines AS (
    SELECT *, min(sold_at) OVER (PARTITION BY customer_key) AS first_sale
    FROM (SELECT DISTINCT * FROM till_lines WHERE customer_key IS NOT NULL)
),
sized AS (
    SELECT *, count(DISTINCT customer_key) OVER (PARTITION BY date_trunc('month', first_sale)) AS cohort_size FROM lines
)
SELECT strftime(first_sale, '%Y%m')::INT AS cohort_month_key,
    date_diff('month', first_sale, sold_at)::INT AS months_since_first,
    count(DISTINCT customer_key) AS active_customers, count(DISTINCT customer_key) / max(cohort_size) AS retention,
    coalesce(sum(quantity_sold::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(20, 2) AS revenue
FROM sized GROUP BY ALL
