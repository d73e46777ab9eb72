WITH sizes AS (
    SELECT 'till_lines' AS table_name, count(*) AS n FROM till_lines GROUP BY line_id
    UNION ALL SELECT 'attendance_scans', count(*) FROM attendance_scans GROUP BY date_key, student_key, class_key
    UNION ALL SELECT 'order_events', count(*) FROM order_events GROUP BY order_id, status
    UNION ALL
    SELECT 'product_extracts', count(*) FROM product_extracts GROUP BY source_system, extract_date, product_code
    UNION ALL SELECT 'product_master', count(*) FROM product_master GROUP BY product_code
),
declared (table_name) AS (
    VALUES ('till_lines'), ('attendance_scans'), ('order_events'), ('product_extracts'), ('product_master')
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS key_count,
    count(*) FILTER (n > 1) AS repeated_keys, row_count - key_count AS surplus_rows,
    coalesce(max(n), 0) AS largest_group, surplus_rows = 0 AS passed
FROM declared LEFT JOIN sizes USING (table_name) GROUP BY table_name
