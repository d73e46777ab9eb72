WITH lines AS (
    SELECT DISTINCT *, isoyear(sold_at) AS fiscal_year, least((week(sold_at) - 1) // 13, 3) AS quarters_before,
        least((week(sold_at) - 1 - 13 * quarters_before) // 4, 2) AS periods_before
    FROM till_lines
),
periods AS (
    SELECT fiscal_year::INT AS fiscal_year, (quarters_before + 1)::INT AS fiscal_quarter,
        (3 * quarters_before + periods_before + 1)::INT AS fiscal_period,
        CASE WHEN periods_before < 2 THEN 4
            WHEN quarters_before = 3 AND week(make_date(fiscal_year, 12, 31)) = 53 THEN 6 ELSE 5 END AS weeks_in_period,
        coalesce(sum(quantity_sold), 0)::BIGINT AS units,
        coalesce(sum(quantity_sold::DECIMAL(20, 0) * unit_price), 0)::DECIMAL(20, 2) AS revenue
    FROM lines GROUP BY ALL
),
covered AS (
    SELECT *,
        date_trunc('week', make_date(fiscal_year, 1, 4))::DATE
            + 7 * (13 * (fiscal_quarter - 1) + 4 * ((fiscal_period - 1) % 3)) AS first_day,
        least(first_day + 7 * weeks_in_period - 1, (SELECT max(sold_at)::DATE FROM lines))
            - greatest(first_day, (SELECT min(sold_at)::DATE FROM lines)) + 1 AS days_covered
    FROM periods
)
SELECT * EXCLUDE (first_day), 7 * revenue::DOUBLE / days_covered AS revenue_per_week,
    days_covered < 7 * weeks_in_period AS is_part_period
FROM covered
