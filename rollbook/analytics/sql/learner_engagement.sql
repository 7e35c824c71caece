-- uses: enrolled_learners, group_rosters, attendance_log, module_submissions, activities, course_credentials
SELECT course, email, pct_completed,
       (SELECT count(*) FROM group_rosters r WHERE r.course = e.course AND r.email = e.email) AS group_count,
       (SELECT count(DISTINCT session_label) FROM attendance_log a
        WHERE a.course = e.course AND a.email = e.email) AS sessions,
       (SELECT count(DISTINCT module_name) FROM module_submissions s
        WHERE s.course = e.course AND s.email = e.email) AS modules,
       (SELECT max(active_at) FROM activities a WHERE a.course = e.course AND a.email = e.email) AS last_active_at,
       EXISTS (SELECT 1 FROM module_submissions s
               WHERE s.course = e.course AND s.email = e.email
                 AND module_name = 'Request a micro-credential') AS requested,
       EXISTS (SELECT 1 FROM course_credentials c
               WHERE c.course = e.course AND c.email = e.email AND status = 'issued') AS issued
FROM enrolled_learners e
