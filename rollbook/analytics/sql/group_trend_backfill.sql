-- uses: exported_progress, group_rosters, attendance_log, module_submissions
WITH standing AS (
    SELECT course, saved_at, file_name, email, max(pct_completed) AS pct_completed FROM exported_progress GROUP BY ALL
), counted AS (
    SELECT *,
           (SELECT count(DISTINCT session_label) FROM attendance_log a
            WHERE a.course = p.course AND a.email = p.email AND loaded_at <= saved_at) AS sessions,
           (SELECT count(DISTINCT module_name) FROM module_submissions s
            WHERE s.course = p.course AND s.email = p.email AND loaded_at <= saved_at) AS modules
    FROM standing p
)
SELECT course, saved_at, file_name, group_name, count(*) AS learners, avg(pct_completed) AS mean_pct,
       sum(sessions)::BIGINT AS attendances, sum(modules)::BIGINT AS modules_answered
FROM counted JOIN group_rosters USING (course, email)
GROUP BY course, saved_at, file_name, group_name
