-- uses: enrolled_learners, attendance_log, module_submissions, course_credentials
WITH unmatched AS (
    SELECT course, email, count(*) FILTER (origin = 'attendance') AS check_ins,
           count(*) FILTER (origin = 'survey') AS submissions, count(*) FILTER (origin = 'sheet') AS credentials
    FROM (
        SELECT course, email, 'attendance' AS origin FROM attendance_log
        UNION ALL SELECT course, email, 'survey' FROM module_submissions
        UNION ALL SELECT course, email, 'sheet' FROM course_credentials
    ) ANTI JOIN enrolled_learners USING (course, email)
    WHERE email <> ''
    GROUP BY course, email
), suggestions AS (
    SELECT course, u.email, e.email AS suggested_email,
           levenshtein(lower(trim(u.email, ' ')), lower(trim(e.email, ' ')))::INTEGER AS edits
    FROM unmatched u JOIN enrolled_learners e USING (course)
    WHERE edits <= 1
    QUALIFY row_number() OVER (PARTITION BY course, u.email ORDER BY edits, e.email) = 1
)
SELECT * FROM unmatched LEFT JOIN suggestions USING (course, email)
