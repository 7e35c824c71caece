-- uses: module_submissions
SELECT course, module_name, email, row_id, token, submitted_ts,
       count(*) OVER own AS submissions, min(loaded_at) OVER own AS first_loaded_at
FROM module_submissions
WINDOW own AS (PARTITION BY course, module_name, email)
QUALIFY is_current
