SELECT title, count(*) AS occurrences,
       CASE WHEN contains(title, ' - ') THEN title[strpos(title, ' - ') + 3:] END AS module_name
FROM survey_rows JOIN workbook_tabs USING (tab_id)
GROUP BY title
