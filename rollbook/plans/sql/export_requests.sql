-- uses: course_settings, reporting_groups
SELECT course, 'progress' AS kind, NULL::VARCHAR AS group_name, NULL::VARCHAR AS url FROM course_settings WHERE listed
UNION
SELECT course, 'group', group_name, href || '.csv'
FROM reporting_groups
JOIN course_settings USING (course)
JOIN group_catalog ON split_part(row_text, chr(10), 1) = group_name
WHERE listed AND group_role = 'participant' AND href <> ''
