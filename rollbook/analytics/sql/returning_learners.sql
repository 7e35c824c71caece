-- uses: enrolled_learners
WITH moves AS (
    SELECT course AS from_course, pct_completed AS pct_before,
           lead(course) OVER own AS to_course, lead(pct_completed) OVER own AS pct_after
    FROM enrolled_learners
    WHERE started_at IS NOT NULL
    WINDOW own AS (PARTITION BY email ORDER BY started_at, course)
)
SELECT from_course, to_course, count(*) AS learners, count(*) FILTER (pct_before >= 100) AS completed_before,
       count(*) FILTER (pct_after >= 100) AS completed_after
FROM moves
WHERE to_course IS NOT NULL
GROUP BY from_course, to_course
