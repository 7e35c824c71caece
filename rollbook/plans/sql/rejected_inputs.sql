-- SQL cannot read MIME, so this needs a table parsed_notices with one classified row per notice.
-- uses: course_settings
SELECT course, 'roster' AS input_kind, file_name AS item, 'no_email' AS reason, count(*) AS skipped_rows
FROM roster_rows
WHERE starts_with(file_name, 'Group') AND NOT list_contains(headings, 'Email')
GROUP BY course, file_name
UNION
SELECT course, 'attendance', title, 'empty', 0
FROM workbook_tabs JOIN course_settings ON attendance_url = workbook_url ANTI JOIN checkins USING (tab_id)
UNION
SELECT course, 'survey', title, CASE WHEN contains(title, ' - ') THEN 'no_email' ELSE 'bad_title' END, count(row_id)
FROM workbook_tabs JOIN course_settings ON answers_url = workbook_url LEFT JOIN survey_rows USING (tab_id)
WHERE NOT (contains(title, ' - ') AND list_contains(headings, 'email'))
GROUP BY course, title
UNION
SELECT course, 'mail', message_id::VARCHAR, CASE WHEN link IS NULL THEN 'no_link' ELSE 'bad_subject' END, 1
FROM parsed_notices
WHERE link IS NULL OR kind = 'unknown'
