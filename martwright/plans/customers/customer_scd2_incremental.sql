WITH counted AS (
    SELECT * FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_key, effective_date ORDER BY change_seq DESC) = 1
),
turns AS (
    SELECT * FROM counted
    WINDOW w AS (PARTITION BY customer_key ORDER BY effective_date)
    QUALIFY op = 'D' OR coalesce(lag(op) OVER w, 'D') = 'D'
        OR segment IS DISTINCT FROM lag(segment) OVER w
        OR city IS DISTINCT FROM lag(city) OVER w
),
stretches AS (
    SELECT *, lead(effective_date) OVER (PARTITION BY customer_key ORDER BY effective_date) AS ends FROM turns
),
versions AS (
    SELECT customer_key, (row_number() OVER (PARTITION BY customer_key ORDER BY effective_date))::INT AS version,
        segment, city, effective_date AS valid_from, coalesce(ends, DATE '9999-12-31') AS valid_to,
        ends IS NULL AS is_current
    FROM stretches WHERE op <> 'D'
)
SELECT * FROM versions
