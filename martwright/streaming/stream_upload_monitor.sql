WITH placed AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, uploaded_at) - to_hours(unnest([0, 12])) AS window_start FROM till_lines
)
SELECT store_code, window_start, count(*) AS rows_received,
    count(*) FILTER (uploaded_at > sold_at + INTERVAL 24 HOUR) AS late_rows,
    max(date_diff('second', date_trunc('second', sold_at), date_trunc('second', uploaded_at))) AS longest_delay_seconds
FROM placed GROUP BY store_code, window_start
