-- uses: attendance_log
SELECT course, session_label, time_bucket(INTERVAL 10 MINUTES, checked_in_at) AS window_start,
       count(*) FILTER (loaded_at <= checked_in_at + INTERVAL 24 HOURS) AS on_time,
       count(*) FILTER (loaded_at > checked_in_at + INTERVAL 24 HOURS) AS late
FROM attendance_log
WHERE checked_in_at IS NOT NULL
GROUP BY ALL
