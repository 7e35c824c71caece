SELECT group_name, count(*) AS occurrences,
       CASE WHEN group_name = '' THEN '' ELSE array_to_string(
           [upper(run[1]) || run[2:] FOR run IN regexp_extract_all(lower(group_name), '\p{Ll}+|\P{Ll}+')], ''
       ) END AS roster_name
FROM group_routing
GROUP BY group_name
