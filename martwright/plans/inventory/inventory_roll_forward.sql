WITH moves AS (
    SELECT DISTINCT *, date_trunc('week', greatest(move_date, posted_date))::DATE AS booked,
        coalesce(quantity::BIGINT, 0)
            * CASE move_type WHEN 'receipt' THEN 1 WHEN 'adjust' THEN 1 WHEN 'sale' THEN -1 ELSE 0 END AS on_hand,
        coalesce(quantity::BIGINT, 0)
            * CASE move_type WHEN 'order' THEN 1 WHEN 'receipt' THEN -1 ELSE 0 END AS on_order
    FROM stock_moves
),
weeks AS (
    SELECT product_code, store_code,
        unnest(generate_series(min(booked), (SELECT max(booked) FROM moves), INTERVAL 7 DAY))::DATE AS monday
    FROM moves JOIN product_master USING (product_code) JOIN store_master USING (store_code)
    GROUP BY product_code, store_code
)
SELECT yearweek(monday)::INT AS week_key, product_code, store_code,
    coalesce(sum(on_hand) FILTER (booked < monday), 0)::BIGINT AS opening_on_hand,
    coalesce(sum(on_hand) FILTER (move_date >= monday), 0)::BIGINT AS week_change,
    coalesce(sum(on_hand) FILTER (booked = monday AND move_date < monday), 0)::BIGINT AS late_change,
    sum(on_hand)::BIGINT AS quantity_on_hand, sum(on_order)::BIGINT AS quantity_on_order
FROM weeks JOIN moves USING (product_code, store_code) WHERE booked <= monday GROUP BY ALL
