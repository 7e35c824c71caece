-- uses: course_settings, group_members, attendance_log, module_tabs
WITH reported AS (
    SELECT DISTINCT course FROM group_members JOIN course_settings USING (course) WHERE listed
), module_columns AS (
    SELECT course, module_name, heading, module_name || '_' || heading AS name, [tab_no, tab_id, heading_no] AS place
    FROM module_tabs, unnest(headings) WITH ORDINALITY AS header(heading, heading_no)
    WHERE heading <> 'email' AND NOT regexp_matches(name, 'Token|first_name|last_name')
), candidates AS (
    SELECT course, name, [1, number] AS place
    FROM reported, unnest([
        'First Name', 'Last Name', 'Email', 'Credential Status', 'Notes', 'Last Sign In',
        'Request a micro-credential_Submitted At', 'Group', 'Company', 'Attendance Count', '% Completed'
    ]) WITH ORDINALITY AS leaders(name, number)
    WHERE NOT contains(name, '_') OR (course, name) IN (SELECT (course, name) FROM module_columns)
    UNION ALL
    SELECT course, module_name || '_concat_answers', [2, tab_no, tab_id, 1]
    FROM module_tabs WHERE reflective IS NOT NULL
    UNION ALL
    SELECT course, first(name ORDER BY place), [2, tab_no, tab_id, 2]
    FROM module_tabs JOIN module_columns USING (course, module_name)
    WHERE reflective IS NOT NULL AND starts_with(heading, 'Thank')
    GROUP BY course, tab_no, tab_id
    UNION ALL
    SELECT course, first(name ORDER BY place), [3]
    FROM module_columns WHERE starts_with(name, 'Feedback_Overall how do you rate') GROUP BY course
    UNION ALL
    SELECT course, 'Started At', [4] FROM reported
    UNION ALL
    SELECT course, 'Attendance - ' || session_label, [5]
    FROM attendance_log SEMI JOIN group_members USING (course, email)
    UNION ALL
    SELECT course, name, [6] || place FROM module_columns
    UNION ALL
    SELECT course, 'Extended Survey Eligibility', [7] FROM reported WHERE NOT contains(course, 'Fall 2022')
)
SELECT course, (row_number() OVER (PARTITION BY course ORDER BY min(place), name))::INTEGER AS column_no,
       name AS column_name
FROM candidates JOIN reported USING (course)
WHERE NOT regexp_matches(name, 'Token|first_name|last_name')
GROUP BY course, name
