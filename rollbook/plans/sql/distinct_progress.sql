-- uses: grouped_progress
SELECT DISTINCT * FROM grouped_progress
