-- uses: exported_progress
WITH applied AS (
    SELECT course, saved_at, max(file_name) AS file_name,
           row_number() OVER own AS export_no, lead(saved_at) OVER own AS next_at
    FROM exported_progress
    GROUP BY course, saved_at
    WINDOW own AS (PARTITION BY course ORDER BY saved_at)
), states AS (
    SELECT course, email, saved_at, next_at, export_no, max(pct_completed) AS pct_completed, max(company) AS company
    FROM exported_progress JOIN applied USING (course, saved_at, file_name)
    WHERE email <> ''
    GROUP BY ALL
), runs AS (
    SELECT *,
           export_no - row_number() OVER (PARTITION BY course, email, pct_completed, company ORDER BY export_no) AS run
    FROM states
)
SELECT course, email, min(saved_at) AS valid_from, last(next_at ORDER BY export_no) AS valid_to, pct_completed, company
FROM runs
GROUP BY course, email, pct_completed, company, run
