-- uses: course_settings, reporting_groups, current_progress, master_rows
SELECT p.course, p.group_name || ' Progress Report.csv' AS report_name, p.group_name, count(email) AS report_rows,
       count(DISTINCT email) AS learners, coalesce(sum(attendance_count), 0)::BIGINT AS attendance_total
FROM (SELECT DISTINCT course, group_name, roster_name FROM reporting_groups WHERE group_role = 'partner') p
LEFT JOIN master_rows m ON m.course = p.course AND m.group_name = p.roster_name
WHERE p.course IN (SELECT course FROM course_settings WHERE listed INTERSECT SELECT course FROM current_progress)
GROUP BY p.course, p.group_name
