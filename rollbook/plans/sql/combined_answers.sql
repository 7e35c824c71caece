-- uses: module_submissions
SELECT course, row_id, module_name, email, concat_answers
FROM module_submissions
WHERE is_latest AND concat_answers IS NOT NULL
