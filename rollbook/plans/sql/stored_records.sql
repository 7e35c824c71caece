SELECT *, 'progress' AS origin FROM progress_rows
UNION ALL BY NAME
SELECT * EXCLUDE (headings), 'roster' AS origin FROM roster_rows
