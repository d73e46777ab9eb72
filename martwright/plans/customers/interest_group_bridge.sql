WITH sets AS (
    SELECT list_sort(list_distinct(interests)) AS members, min(change_seq) AS first_change_seq,
        count(DISTINCT customer_key) AS customer_count
    FROM customer_feed WHERE op <> 'D' GROUP BY 1
)
SELECT first_change_seq, unnest(members) AS interest, len(members)::INT AS member_count, 1 / len(members) AS weight,
    customer_count
FROM sets
