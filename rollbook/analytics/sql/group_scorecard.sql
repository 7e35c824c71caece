-- uses: learner_engagement, group_rosters
WITH counted AS (
    SELECT 'group' AS grain, course, group_name, pct_completed, sessions, issued
    FROM learner_engagement JOIN group_rosters USING (course, email)
    UNION ALL
    SELECT 'course', course, '', pct_completed, sessions, issued FROM learner_engagement WHERE group_count > 0
    UNION ALL
    SELECT 'all', '', '', pct_completed, sessions, issued FROM learner_engagement WHERE group_count > 0
    UNION ALL
    SELECT 'all', '', '', NULL, NULL, NULL
)
SELECT grain, course, group_name, count(sessions) AS learners, count(*) FILTER (pct_completed >= 100) AS completed,
       count(*) FILTER (issued) AS issued, avg(pct_completed) AS mean_pct, median(pct_completed) AS median_pct,
       avg(sessions) AS mean_sessions
FROM counted
GROUP BY grain, course, group_name
