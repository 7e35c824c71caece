-- uses: grouped_progress
SELECT * FROM grouped_progress ORDER BY course, group_name, last_name NULLS LAST, email
