-- uses: mailed_progress, mailed_rosters, reporting_groups
WITH members AS (
    SELECT *, max(listed_at) OVER (PARTITION BY course, group_name) AS roster_at,
           EXISTS (FROM mailed_progress p WHERE p.course = r.course AND p.email = r.email) AS enrolled,
           EXISTS (FROM reporting_groups g
                   WHERE g.course = r.course AND g.roster_name = r.group_name AND group_role = 'partner') AS partner
    FROM mailed_rosters r
)
SELECT course, group_name, partner, roster_at, progress_at,
       (progress_at::DATE - roster_at::DATE)::INTEGER AS days_behind,
       count(*) FILTER (enrolled) AS learners,
       count(*) FILTER (enrolled AND listed_at < roster_at) AS carried_over
FROM members
JOIN (SELECT DISTINCT course, saved_at AS progress_at FROM mailed_progress) USING (course)
GROUP BY ALL
