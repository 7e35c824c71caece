-- uses: stored_records
SELECT file_name, count(*) AS occurrences, regexp_replace(split_part(file_name, '_', -1), '\.csv$', '') AS report_name
FROM stored_records
GROUP BY file_name
