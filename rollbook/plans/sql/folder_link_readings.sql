SELECT cell, count(*) AS occurrences, nullif(regexp_extract(cell, '/folders/([^/?#]*)', 1), '') AS folder_id
FROM (SELECT unnest(cells).cell AS cell FROM group_routing)
GROUP BY cell
