SELECT DISTINCT entry.course, group_name,
       CASE WHEN entry.cell = 'x' THEN 'participant' ELSE 'partner' END AS group_role,
       nullif(regexp_extract(entry.cell, '/folders/([^/?#]*)', 1), '') AS folder_id,
       array_to_string(
           [upper(run[1]) || run[2:] FOR run IN regexp_extract_all(lower(group_name), '\p{Ll}+|\P{Ll}+')], ''
       ) AS roster_name
FROM group_routing, unnest(cells) AS matrix(entry)
WHERE group_name <> '' AND entry.course <> ''
  AND (entry.cell = 'x' OR starts_with(entry.cell, 'https://files.example.org/drive/'))
