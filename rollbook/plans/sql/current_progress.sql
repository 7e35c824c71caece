-- uses: exported_progress
SELECT * EXCLUDE (recency) FROM exported_progress WHERE recency = 1
