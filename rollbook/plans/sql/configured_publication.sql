-- uses: course_settings, grouped_progress, master_report, master_report_layout
WITH tables AS (
    SELECT course, 'progress' AS kind, 1 AS turn, count(*) AS table_rows, 8 AS table_columns,
           count(DISTINCT email) AS learners
    FROM grouped_progress GROUP BY course
    UNION ALL
    SELECT course, 'master', 2, count(*), (SELECT count(*) FROM master_report_layout l WHERE l.course = m.course),
           count(DISTINCT email)
    FROM master_report m GROUP BY course
),
publications AS (
    SELECT *, if(turn = 1, progress_url, master_url) AS location FROM tables JOIN course_settings USING (course) WHERE listed
),
remaining AS (
    SELECT * FROM publications WHERE location <> ''
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY row_no DESC, turn DESC) = 1
)
SELECT p.course, p.kind, p.location,
       CASE WHEN r.course IS NULL THEN 'no_location' WHEN (p.course, p.kind) = (r.course, r.kind) THEN 'published'
            ELSE 'overwritten' END AS status,
       r.table_rows, r.table_columns::INTEGER AS table_columns, r.learners
FROM publications p LEFT JOIN remaining r USING (location)
