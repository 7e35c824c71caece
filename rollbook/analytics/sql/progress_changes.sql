-- uses: exported_progress
WITH earlier AS (
    SELECT course, email, max(pct_completed) AS old_pct
    FROM exported_progress WHERE recency = 2 AND email <> '' GROUP BY ALL
), later AS (
    SELECT course, email, max(pct_completed) AS new_pct
    FROM exported_progress WHERE recency = 1 AND email <> '' GROUP BY ALL
)
SELECT course, email,
       CASE WHEN earlier.email IS NULL THEN 'joined'
            WHEN later.email IS NULL THEN 'left'
            ELSE 'changed' END AS change_kind,
       old_pct, new_pct
FROM earlier FULL JOIN later USING (course, email)
WHERE change_kind <> 'changed' OR old_pct IS DISTINCT FROM new_pct
