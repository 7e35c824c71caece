-- uses: attendance_log, module_submissions
SELECT course, email, checked_in_at AS active_at FROM attendance_log WHERE email <> '' AND checked_in_at IS NOT NULL
UNION ALL
SELECT course, email, submitted_ts FROM module_submissions WHERE submitted_ts IS NOT NULL
