SELECT DISTINCT course, regexp_replace(split_part(file_name, '_', -1), '\.csv$', '') AS group_name, email
FROM roster_rows
WHERE starts_with(file_name, 'Group') AND list_contains(headings, 'Email') AND email <> ''
