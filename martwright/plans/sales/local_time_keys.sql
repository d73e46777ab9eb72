WITH lines AS (SELECT DISTINCT * FROM till_lines),
zones AS (
    -- The engine's list also holds three-letter forms that are no IANA names.
    SELECT name AS time_zone, name AS zone FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (len(name) <> 3
        OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
),
clocks AS (
    SELECT line_id, sold_at, zone, timezone(coalesce(zone, 'UTC'), timezone('UTC', sold_at)) AS wall
    FROM lines LEFT JOIN store_master USING (store_code) LEFT JOIN zones USING (time_zone)
)
SELECT line_id, strftime(sold_at, '%Y%m%d')::INT AS utc_date_key,
    (hour(sold_at) * 60 + minute(sold_at))::INT AS utc_minute, strftime(wall, '%Y%m%d')::INT AS local_date_key,
    (hour(wall) * 60 + minute(wall))::INT AS local_minute, zone IS NULL AS zone_assumed
FROM clocks
