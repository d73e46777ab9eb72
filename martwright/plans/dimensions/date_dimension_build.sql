WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(sold_at)), 1, 1), make_date(year(max(sold_at)), 12, 31), INTERVAL 1 DAY))::DATE AS day
    FROM till_lines
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date, dayname(day) AS day_of_week,
    monthname(day) AS month_name, quarter(day)::INT AS quarter, year(day)::INT AS year, yearweek(day)::INT AS week_key
FROM days
