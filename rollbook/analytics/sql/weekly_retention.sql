-- uses: activities, enrolled_learners
WITH weeks AS (
    SELECT DISTINCT course, email, date_trunc('week', active_at)::DATE AS week,
           date_trunc('week', min(active_at) OVER (PARTITION BY course, email))::DATE AS cohort_week
    FROM activities SEMI JOIN enrolled_learners USING (course, email)
)
SELECT course, cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS active, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks
JOIN (SELECT course, cohort_week, count(DISTINCT email) AS cohort_size FROM weeks GROUP BY ALL)
    USING (course, cohort_week)
GROUP BY course, cohort_week, week, cohort_size
