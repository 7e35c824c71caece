-- uses: parsed_downloads
SELECT file_id, record_no,
       nullif(cells[list_position(header, 'Email')], '') AS email,
       nullif(cells[list_position(header, 'First Name')], '') AS first_name,
       nullif(cells[list_position(header, 'Last Name')], '') AS last_name,
       nullif(cells[list_position(header, 'Company')], '') AS company,
       nullif(cells[list_position(header, '% Completed')], '') AS pct_completed,
       nullif(cells[list_position(header, 'Last Sign In')], '') AS last_sign_in,
       nullif(cells[list_position(header, 'Started At')], '') AS started_at
FROM (
    SELECT file_id, lines[1] AS header, unnest(lines) AS cells, unnest(range(len(lines))) AS record_no
    FROM parsed_downloads
)
WHERE record_no > 0 AND list_contains(header, 'Email')
