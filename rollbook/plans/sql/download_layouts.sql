-- uses: parsed_downloads
SELECT coalesce(array_to_string(lines[1], '|'), '') AS layout, count(*) AS files,
       sum(len(lines[2:]))::BIGINT AS records, coalesce(bool_or(list_contains(lines[1], 'Email')), false) AS has_email,
       sum(len([cells FOR cells IN lines IF len(cells) <> len(lines[1])]))::BIGINT AS ragged_records
FROM parsed_downloads
GROUP BY layout
