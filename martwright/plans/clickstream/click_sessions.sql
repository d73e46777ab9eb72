WITH flagged AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 6 HOUR, true) AS opens
    FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
),
numbered AS (SELECT *, (sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts))::INT AS session_no FROM flagged)
SELECT user_id, session_no, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
    count(*) FILTER (event_type = 'view') AS view_count, count(*) FILTER (event_type = 'click') AS click_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    coalesce(max(ts) FILTER (event_type = 'purchase') > min(ts) FILTER (event_type = 'view'), false) AS converted
FROM numbered GROUP BY user_id, session_no
