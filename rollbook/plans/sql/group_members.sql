-- uses: grouped_progress
SELECT DISTINCT course, group_name, email FROM grouped_progress
