SELECT class_key, count(DISTINCT student_key) AS students_attended
FROM attendance_scans
WHERE date_key = 20260617 AND student_key IS NOT NULL AND teacher_key IS NOT NULL
GROUP BY class_key
