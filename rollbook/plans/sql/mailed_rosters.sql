-- The members of each group after the mail, with the last time at which a file listed them.
-- uses: stored_exports
SELECT course, regexp_replace(split_part(file_name, '_', -1), '\.csv$', '') AS group_name, email,
       max(saved_at) AS listed_at
FROM stored_exports
WHERE origin <> 'progress' AND starts_with(file_name, 'Group') AND list_contains(headings, 'Email') AND email <> ''
GROUP BY ALL
