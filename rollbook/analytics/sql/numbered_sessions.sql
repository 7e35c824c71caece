-- uses: attendance_log
SELECT course, session_label, count(*) AS check_ins,
       (row_number() OVER (PARTITION BY course ORDER BY min(tab_no), session_label))::INTEGER AS session_no
FROM attendance_log JOIN workbook_tabs USING (tab_id)
GROUP BY course, session_label
