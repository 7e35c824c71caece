-- The rows of the store after the mail. A fetched file without records has one row without a record number.
-- uses: export_manifest, parsed_downloads, downloaded_records
WITH fetched AS (
    SELECT course, file_name, received_at AS saved_at, link AS source_url
    FROM export_manifest
    WHERE link IN (SELECT source_url FROM parsed_downloads)
)
SELECT *, 'progress' AS origin, 1 AS record_no FROM progress_rows ANTI JOIN fetched USING (course, file_name)
UNION ALL BY NAME
SELECT *, 'roster' AS origin, 1 AS record_no FROM roster_rows ANTI JOIN fetched USING (course, file_name)
UNION ALL BY NAME
SELECT *, 'mail' AS origin, ['Email'] AS headings
FROM fetched
LEFT JOIN (SELECT source_url, r.* FROM downloaded_records r JOIN downloads USING (file_id)) USING (source_url)
