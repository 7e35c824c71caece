-- The records of each course's newest progress export after the mail.
-- uses: stored_exports
SELECT *
FROM stored_exports
WHERE record_no IS NOT NULL AND origin <> 'roster' AND starts_with(file_name, 'Progress Report')
  AND lower(regexp_replace(split_part(file_name, '_', -1), '\.csv$', '')) = lower(course)
QUALIFY rank() OVER (PARTITION BY course ORDER BY saved_at DESC, file_name DESC) = 1
