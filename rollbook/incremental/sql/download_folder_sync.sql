-- uses: downloaded_records
WITH shown AS (
    SELECT file_name, listing, arg_max(file_id, (saved_at, file_id)) AS file_id
    FROM downloads, unnest(listings) AS listed(listing)
    WHERE listing IS NOT NULL AND NOT ends_with(file_name, '.crdownload')
    GROUP BY file_name, listing
),
stays AS (
    SELECT file_name, min(listing) AS first_listing, max(listing) AS last_listing, arg_min(file_id, listing) AS file_id
    FROM (SELECT *, listing - row_number() OVER (PARTITION BY file_name ORDER BY listing) AS stay FROM shown)
    GROUP BY file_name, stay
)
SELECT file_name, first_listing, last_listing, count(record_no) AS records, count(DISTINCT email) AS emails
FROM stays LEFT JOIN downloaded_records USING (file_id)
GROUP BY ALL
