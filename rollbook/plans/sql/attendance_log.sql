-- uses: course_settings
SELECT course, tab_id, regexp_replace(title, '^Session - ', '') AS session_label,
       email, first_name, last_name, submitted_at,
       CASE WHEN regexp_full_match(submitted_at, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?')
            THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END AS checked_in_at,
       loaded_at
FROM checkins
JOIN workbook_tabs USING (tab_id)
JOIN course_settings ON attendance_url = workbook_url
