WITH covered AS (
    SELECT DISTINCT promotion_key, product_code,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM promo_calendar WHERE product_code IS NOT NULL AND end_date >= start_date
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, product_code, promotion_key
FROM covered JOIN product_master USING (product_code)
