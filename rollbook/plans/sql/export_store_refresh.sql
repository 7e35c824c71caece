-- uses: stored_exports
SELECT course, file_name,
       CASE WHEN NOT bool_or(origin = 'mail') THEN 'kept'
            WHEN bool_or(existed) THEN 'replaced'
            ELSE 'added' END AS outcome,
       max(saved_at) AS saved_at, count(record_no) AS records, count(DISTINCT nullif(email, '')) AS emails
FROM stored_exports
LEFT JOIN (
    SELECT course, file_name, true AS existed FROM progress_rows UNION SELECT course, file_name, true FROM roster_rows
) USING (course, file_name)
GROUP BY course, file_name
