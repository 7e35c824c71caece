-- uses: module_submissions
WITH pairs AS (
    SELECT course, row_id, module_name, email, cells, lag(cells) OVER own AS old_cells,
           lag(row_id) OVER own AS previous_row_id,
           date_diff('second', lag(submitted_ts) OVER own, submitted_ts) AS seconds_between
    FROM module_submissions
    WHERE submitted_ts IS NOT NULL
    WINDOW own AS (PARTITION BY course, tab_id, email ORDER BY submitted_ts, row_id)
)
SELECT course, row_id, cell.number::INTEGER AS question_no, previous_row_id, module_name, email, cell.question,
       old_cells[cell.number].answer AS old_answer, cell.answer AS new_answer, seconds_between
FROM (SELECT *, unnest(cells) AS cell FROM pairs)
WHERE old_answer <> new_answer
