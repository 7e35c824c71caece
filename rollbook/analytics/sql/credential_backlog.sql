-- uses: enrolled_learners, module_submissions, course_credentials
WITH requests AS (
    SELECT course, email, min(submitted_ts) AS first_requested_at
    FROM module_submissions WHERE module_name = 'Request a micro-credential' GROUP BY course, email
)
SELECT course, email, first_requested_at, pct_completed,
       EXISTS (SELECT 1 FROM course_credentials c WHERE c.course = r.course AND c.email = r.email) AS on_sheet,
       row_number() OVER (PARTITION BY course ORDER BY first_requested_at NULLS LAST, email) AS queue_no
FROM requests r
JOIN enrolled_learners USING (course, email)
ANTI JOIN (SELECT course, email FROM course_credentials WHERE status IN ('issued', 'declined')) USING (course, email)
