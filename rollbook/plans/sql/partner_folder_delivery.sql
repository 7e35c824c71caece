-- uses: course_settings, reporting_groups, partner_reports
SELECT folder_id, report_name, arg_max(course, row_no) AS course, arg_max(report_rows, row_no) AS report_rows,
       count(*) AS deliveries
FROM partner_reports
JOIN reporting_groups USING (course, group_name)
JOIN course_settings USING (course)
WHERE folder_id IS NOT NULL
GROUP BY folder_id, report_name
