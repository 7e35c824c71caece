SELECT course_name AS course, row_no, answers_url, attendance_url, progress_url, master_url, credential_url,
       EXISTS (SELECT 1 FROM course_catalog, unnest(courses) AS listing(entry) WHERE entry.name = course_name) AS listed
FROM course_config
WHERE course_name <> ''
QUALIFY row_number() OVER (PARTITION BY course_name ORDER BY row_no) = 1
