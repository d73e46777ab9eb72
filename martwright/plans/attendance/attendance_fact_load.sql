SELECT date_key, student_key, class_key, min(teacher_key) AS teacher_key
FROM attendance_scans
WHERE student_key IS NOT NULL AND teacher_key IS NOT NULL
    AND date_key BETWEEN 10000000 AND 99999999 AND try_strptime(date_key::VARCHAR, '%Y%m%d') IS NOT NULL
GROUP BY ALL
