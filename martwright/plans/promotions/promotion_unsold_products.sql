WITH covered AS (
    SELECT DISTINCT promotion_key, product_code,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM promo_calendar WHERE product_code IS NOT NULL AND end_date >= start_date
),
sold AS (SELECT DISTINCT product_code, sold_at::DATE AS day, true AS found FROM till_lines)
SELECT promotion_key, product_code, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS eligible_days
FROM covered LEFT JOIN sold USING (product_code, day)
GROUP BY promotion_key, product_code HAVING count(found) = 0
