-- uses: module_submissions, reporting_groups, group_rosters
WITH partner_members AS (
    SELECT DISTINCT p.course, p.group_name, r.email
    FROM reporting_groups p JOIN group_rosters r ON r.course = p.course AND r.group_name = p.roster_name
    WHERE group_role = 'partner'
)
SELECT course, group_name, submitted_ts::DATE AS activity_date,
       count(*) AS submissions, count(DISTINCT email) AS learners
FROM (SELECT DISTINCT course, module_name, email, token, submitted_ts FROM module_submissions)
JOIN partner_members USING (course, email)
WHERE submitted_ts IS NOT NULL
GROUP BY ALL
