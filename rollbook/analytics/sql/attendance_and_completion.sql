-- uses: learner_engagement
WITH correlations AS (
    SELECT course, corr(sessions, pct_completed) AS course_correlation
    FROM learner_engagement
    WHERE pct_completed IS NOT NULL
    GROUP BY course
    HAVING min(sessions) < max(sessions) AND min(pct_completed) < max(pct_completed)
)
SELECT course, sessions, count(*) AS learners, avg(pct_completed) AS mean_pct, avg(issued::INTEGER) AS issued_share,
       max(course_correlation) AS course_correlation
FROM learner_engagement LEFT JOIN correlations USING (course)
GROUP BY course, sessions
