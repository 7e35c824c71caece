-- uses: group_members, module_submissions
SELECT DISTINCT course, email,
       CASE WHEN contains(course, 'Fall 2022') THEN NULL WHEN qualifies THEN 'Yes' ELSE '' END AS eligibility
FROM group_members
LEFT JOIN (
    SELECT course, email, qualifies FROM module_submissions
    WHERE is_latest AND module_name = 'Before You Begin + Welcome Survey'
) USING (course, email)
