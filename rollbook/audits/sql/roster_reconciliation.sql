-- uses: enrolled_learners, group_rosters
SELECT course, email, 'no_group' AS finding, 0::BIGINT AS group_count,
       (SELECT min(r.email) FROM group_rosters r
        WHERE r.course = e.course AND lower(trim(r.email, ' ')) = lower(trim(e.email, ' '))) AS near_match
FROM enrolled_learners e ANTI JOIN group_rosters USING (course, email)
UNION ALL
SELECT course, email, 'not_enrolled', count(*),
       (SELECT min(e.email) FROM enrolled_learners e
        WHERE r.course = e.course AND lower(trim(r.email, ' ')) = lower(trim(e.email, ' ')))
FROM group_rosters r ANTI JOIN enrolled_learners USING (course, email)
GROUP BY course, email
