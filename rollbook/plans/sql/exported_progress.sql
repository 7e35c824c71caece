-- The rows of all of each course's own exports. Recency 1 is the current export.
SELECT course, file_name, saved_at, email, first_name, last_name, company,
       CASE WHEN regexp_full_match(pct_completed, '[0-9]+(\.[0-9]+)?') THEN pct_completed::DOUBLE END AS pct_completed,
       last_sign_in, started_at,
       dense_rank() OVER (PARTITION BY course ORDER BY saved_at DESC, file_name DESC) AS recency
FROM progress_rows
WHERE starts_with(file_name, 'Progress Report')
  AND lower(regexp_replace(split_part(file_name, '_', -1), '\.csv$', '')) = lower(course)
