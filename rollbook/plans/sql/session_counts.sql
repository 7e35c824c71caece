-- uses: attendance_log
SELECT course, email, count(DISTINCT session_label) AS attendance_count
FROM attendance_log
WHERE email <> ''
GROUP BY course, email
