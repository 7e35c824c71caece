-- uses: group_members, module_submissions
WITH profiles AS (
    SELECT course AS of_course, coalesce(nullif(study_level, ''), '(none)') AS of_level,
           coalesce(nullif(residency, ''), '(none)') AS of_residency,
           qualifies AND NOT contains(course, 'Fall 2022') AS is_eligible
    FROM (SELECT DISTINCT course, email FROM group_members)
    LEFT JOIN (
        SELECT * FROM module_submissions WHERE is_current AND module_name = 'Before You Begin + Welcome Survey'
    ) USING (course, email)
)
SELECT grouping(of_course, of_level, of_residency)::INTEGER AS totalled, coalesce(of_course, '(all)') AS course,
       coalesce(of_level, '(all)') AS study_level, coalesce(of_residency, '(all)') AS residency,
       count(*) AS learners, count(*) FILTER (is_eligible) AS eligible
FROM profiles
GROUP BY CUBE (of_course, of_level, of_residency)
HAVING count(*) > 0
