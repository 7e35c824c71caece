-- uses: module_submissions
SELECT course, row_id, cell.number::INTEGER AS question_no, email,
       module_name || '_' || cell.question AS column_name, cell.answer
FROM (SELECT course, row_id, module_name, email, unnest(cells) AS cell FROM module_submissions WHERE is_latest)
