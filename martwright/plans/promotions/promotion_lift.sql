WITH lines AS (SELECT DISTINCT * FROM till_lines),
daily AS (SELECT product_code, sold_at::DATE AS day, sum(quantity_sold) AS units FROM lines GROUP BY ALL),
covered AS (
    SELECT DISTINCT promotion_key, product_code,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM promo_calendar WHERE product_code IS NOT NULL AND end_date >= start_date
),
promoted AS (
    SELECT promotion_key, product_code, min(day) AS first_day, count(*)::INT AS promo_days,
        coalesce(sum(units), 0)::BIGINT AS promo_units
    FROM covered LEFT JOIN daily USING (product_code, day) GROUP BY ALL
),
baseline AS (
    SELECT * FROM (SELECT promotion_key, product_code, first_day - unnest(range(1, 29))::INT AS day FROM promoted)
    ANTI JOIN covered USING (product_code, day)
    WHERE day >= coalesce((SELECT min(day) FROM daily), day)
)
SELECT promotion_key, product_code, promo_days, promo_units, count(day)::INT AS base_days,
    coalesce(sum(units), 0)::BIGINT AS base_units,
    CASE WHEN base_units > 0 THEN (promo_units / promo_days) / (base_units / base_days) END AS lift
FROM promoted LEFT JOIN baseline USING (promotion_key, product_code) LEFT JOIN daily USING (product_code, day)
GROUP BY 1, 2, 3, 4
