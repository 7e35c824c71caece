-- uses: module_submissions
SELECT course, row_id, module_name, email, token, submitted_at, submitted_ts FROM module_submissions WHERE is_latest
