-- uses: current_progress
SELECT course, email, max(pct_completed) AS pct_completed, min(started_at) AS started_at, max(saved_at) AS saved_at
FROM current_progress
WHERE email <> ''
GROUP BY course, email
