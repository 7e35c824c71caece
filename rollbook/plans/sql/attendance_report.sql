-- uses: group_members, attendance_log
SELECT course, group_name, email, count(session_label) AS attendance_count,
       coalesce(string_agg(session_label, '|' ORDER BY session_label), '') AS sessions
FROM group_members
LEFT JOIN (SELECT DISTINCT course, email, session_label FROM attendance_log) USING (course, email)
GROUP BY course, group_name, email
