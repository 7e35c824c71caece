-- uses: module_submissions
SELECT course, row_id, module_name, email, submitted_ts, concat_answers FROM module_submissions WHERE is_latest
