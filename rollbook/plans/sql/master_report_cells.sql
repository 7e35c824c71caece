-- uses: master_rows, master_report_layout, module_submissions, attendance_log
WITH submission_cells AS (
    SELECT course, row_id, module_name || '_' || cell.question AS column_name, cell.answer AS cell
    FROM (SELECT course, row_id, module_name, unnest(cells) AS cell FROM module_submissions)
    UNION ALL
    SELECT course, row_id, module_name || '_Submitted At', submitted_at FROM module_submissions
    UNION ALL
    SELECT course, row_id, module_name || '_concat_answers', concat_answers FROM module_submissions
), report_cells AS (
    SELECT course, email, group_name, column_name, cell
    FROM (SELECT course, email, group_name, unnest(row_ids) AS row_id FROM master_rows)
    JOIN submission_cells USING (course, row_id)
    UNION ALL
    SELECT course, email, group_name, 'Attendance - ' || session_label, 'ATTENDED'
    FROM master_rows JOIN (SELECT DISTINCT course, email, session_label FROM attendance_log) USING (course, email)
)
SELECT course, email, group_name, column_name, cell, count(*) AS master_rows
FROM report_cells SEMI JOIN master_report_layout USING (course, column_name)
WHERE cell <> ''
GROUP BY ALL
