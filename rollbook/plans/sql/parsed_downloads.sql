-- Each finished download as a list of records, each a list of cells.
SELECT file_id, source_url,
       [[CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?:"[^"]*")+|[^,]*),', 1)]
        FOR line IN regexp_extract_all(regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*")+')
        IF line <> chr(13)] AS lines
FROM downloads
WHERE NOT ends_with(file_name, '.crdownload')
