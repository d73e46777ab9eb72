WITH scans AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS day FROM attendance_scans
    WHERE date_key BETWEEN 10000000 AND 99999999
),
expected AS (
    SELECT DISTINCT m.date_key, e.class_key, e.student_key
    FROM class_enrolments e JOIN (SELECT DISTINCT class_key, date_key, day FROM scans) m USING (class_key)
    WHERE m.day >= e.enrolled_from AND (e.enrolled_to IS NULL OR m.day <= e.enrolled_to)
),
marked AS (
    SELECT e.*, s.date_key IS NOT NULL AS came
    FROM expected e LEFT JOIN (SELECT DISTINCT date_key, class_key, student_key FROM scans) s
        USING (date_key, class_key, student_key)
),
runs AS (
    SELECT student_key, class_key, count(*) AS meetings, sum(came::INT) AS visits
    FROM (SELECT *, sum(came::INT) OVER (PARTITION BY student_key, class_key ORDER BY date_key) AS run FROM marked)
    GROUP BY student_key, class_key, run
)
SELECT student_key, class_key, coalesce(sum(meetings), 0)::INT AS expected_days,
    coalesce(sum(visits), 0)::INT AS attended_days, sum(visits) / sum(meetings) AS attendance_rate,
    coalesce(max(meetings - visits), 0)::INT AS longest_absence
FROM (SELECT DISTINCT student_key, class_key FROM class_enrolments) LEFT JOIN runs USING (student_key, class_key)
GROUP BY ALL
