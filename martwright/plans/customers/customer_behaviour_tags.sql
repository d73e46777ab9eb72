WITH lines AS (SELECT DISTINCT * FROM till_lines),
buyers AS (
    SELECT customer_key, ((SELECT max(sold_at)::DATE FROM lines) - max(sold_at)::DATE)::INT AS recency_days,
        count(DISTINCT receipt_no) AS frequency,
        coalesce(sum(quantity_sold * unit_price::DECIMAL(20, 2)), 0)::DECIMAL(20, 2) AS monetary
    FROM lines WHERE customer_key IS NOT NULL GROUP BY customer_key
),
sorted AS (
    SELECT count(*) AS n, list(recency_days ORDER BY recency_days) AS r, list(frequency ORDER BY frequency) AS f,
        list(monetary ORDER BY monetary) AS m
    FROM buyers
),
cuts AS (
    SELECT r[k * (n - 1) // 5 + 1] AS r, f[k * (n - 1) // 5 + 1] AS f, m[k * (n - 1) // 5 + 1] AS m
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS k FROM sorted)
),
scored AS (
    SELECT *, (SELECT 5 - count(*) FROM cuts WHERE r < recency_days)::INT AS r_score,
        (SELECT 1 + count(*) FROM cuts WHERE f < frequency)::INT AS f_score,
        (SELECT 1 + count(*) FROM cuts WHERE m < monetary)::INT AS m_score
    FROM buyers
)
SELECT *, concat(r_score, f_score, m_score) AS tag FROM scored
