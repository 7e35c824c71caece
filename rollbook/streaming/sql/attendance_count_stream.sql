-- uses: attendance_log
SELECT course, email, count(DISTINCT session_label) AS attendance_count, max(checked_in_at) AS last_checked_in_at
FROM attendance_log
WHERE email <> ''
GROUP BY course, email
