-- uses: group_members, enrolled_learners, activities
WITH seen AS (
    SELECT *, (SELECT max(active_at) FROM activities a
               WHERE a.course = e.course AND a.email = e.email AND active_at <= saved_at) AS last_active_at
    FROM enrolled_learners e
)
SELECT course, group_name, email, pct_completed, last_active_at,
       floor((epoch(saved_at) - epoch(last_active_at)) / 86400)::INTEGER AS idle_days
FROM group_members JOIN seen USING (course, email)
WHERE (pct_completed IS NULL OR pct_completed < 100)
  AND (last_active_at IS NULL OR last_active_at < saved_at - INTERVAL 504 HOURS)
