SELECT 'fact_sales_transaction' AS table_name, 'INSERT' AS write_pattern, count(*) AS row_count
FROM (
    SELECT DISTINCT sold_at::DATE, product_code, store_code
    FROM till_lines JOIN product_master USING (product_code) JOIN store_master USING (store_code)
)
UNION ALL
SELECT 'fact_inventory_snapshot', 'INSERT', count(*)
FROM (
    SELECT unnest(generate_series(
        date_trunc('week', min(move_date)), (SELECT max(move_date) FROM stock_moves), INTERVAL 7 DAY))
    FROM stock_moves JOIN product_master USING (product_code) JOIN store_master USING (store_code)
    GROUP BY product_code, store_code
)
UNION ALL
SELECT 'fact_order_fulfilment', 'MERGE', count(DISTINCT order_id)
FROM order_events JOIN product_master USING (product_code) WHERE status = 'ordered' AND event_date IS NOT NULL
UNION ALL
SELECT 'fact_student_attendance', 'INSERT', count(DISTINCT (date_key, student_key, class_key))
FROM attendance_scans
WHERE student_key IS NOT NULL AND teacher_key IS NOT NULL
    AND date_key BETWEEN 10000000 AND 99999999 AND try_strptime(date_key::VARCHAR, '%Y%m%d') IS NOT NULL
UNION ALL
SELECT 'fact_promotion_eligibility', 'INSERT', count(*)
FROM (
    SELECT DISTINCT promotion_key, product_code, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))
    FROM promo_calendar JOIN product_master USING (product_code)
)
