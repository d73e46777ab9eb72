WITH scans AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day FROM attendance_scans
    WHERE date_key BETWEEN 10000000 AND 99999999
),
expected AS (
    SELECT DISTINCT m.date_key, e.class_key, e.student_key
    FROM class_enrolments e JOIN (SELECT DISTINCT class_key, date_key, day FROM scans) m USING (class_key)
    WHERE m.day >= e.enrolled_from AND (e.enrolled_to IS NULL OR m.day <= e.enrolled_to)
)
SELECT date_key, class_key, student_key FROM expected ANTI JOIN scans USING (date_key, class_key, student_key)
