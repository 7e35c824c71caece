-- uses: course_settings, export_manifest, parsed_downloads
WITH inputs AS (
    SELECT DISTINCT course,
           CASE WHEN starts_with(m.file_name, 'Group') THEN 'roster'
                WHEN starts_with(m.file_name, 'Progress Report')
                     AND lower(regexp_replace(split_part(m.file_name, '_', -1), '\.csv$', '')) = lower(course)
                THEN 'progress' END AS input_kind,
           file_id AS input_id, lines[1] AS headings, coalesce(len(lines[2:]), 0) AS records
    FROM export_manifest m JOIN parsed_downloads ON link = source_url
    UNION ALL
    SELECT course, 'attendance', tab_id, headings, count(*)
    FROM course_settings JOIN workbook_tabs ON workbook_url = attendance_url JOIN checkins USING (tab_id) GROUP BY ALL
    UNION ALL
    SELECT course, 'survey', tab_id, headings, count(*)
    FROM course_settings JOIN workbook_tabs ON workbook_url = answers_url JOIN survey_rows USING (tab_id) GROUP BY ALL
),
required(input_kind, needed) AS (
    VALUES ('progress', ['First Name', 'Last Name', 'Email', 'Last Sign In', 'Company', '% Completed']),
           ('roster', ['Email']),
           ('attendance', ['First name', 'Last name', 'Email', 'Submitted At']),
           ('survey', ['email', 'Submitted At'])
)
SELECT course, input_kind, input_id,
       coalesce(array_to_string([h FOR h IN needed IF list_contains(headings, h) IS NOT true], '|'), '') AS missing,
       CASE WHEN missing = '' THEN 'accepted'
            WHEN input_kind = 'roster' OR starts_with(missing, 'email') THEN 'skipped' ELSE 'refused' END AS verdict,
       records
FROM inputs JOIN required USING (input_kind)
