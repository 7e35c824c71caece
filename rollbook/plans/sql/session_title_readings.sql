SELECT title, count(*) AS occurrences, regexp_replace(title, '^Session - ', '') AS session_label
FROM checkins JOIN workbook_tabs USING (tab_id)
GROUP BY title
