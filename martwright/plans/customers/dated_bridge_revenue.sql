WITH lines AS (SELECT DISTINCT * FROM till_lines),
counted AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
),
sales AS (
    SELECT year(sold_at)::INT AS sale_year, coalesce(quantity_sold * unit_price::DECIMAL(20, 2), 0) AS amount,
        CASE WHEN op <> 'D' AND len(list_distinct(interests)) > 0 THEN list_distinct(interests) ELSE [NULL] END AS held
    FROM lines l ASOF LEFT JOIN counted c ON l.customer_key = c.customer_key AND l.sold_at::DATE >= c.effective_date
)
SELECT sale_year, interest, count(*) AS line_count, sum(amount::DOUBLE / len(held)) AS weighted_revenue,
    sum(amount)::DECIMAL(20, 2) AS impact_revenue
FROM (SELECT *, unnest(held) AS interest FROM sales) GROUP BY ALL
