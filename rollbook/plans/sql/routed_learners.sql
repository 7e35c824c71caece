-- uses: course_settings, partner_destinations, group_members
SELECT course, email, p.group_name, report_name, folder_id
FROM partner_destinations p JOIN group_members m USING (course) JOIN course_settings USING (course)
WHERE listed AND m.group_name = p.roster_name
