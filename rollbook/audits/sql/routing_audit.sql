-- uses: reporting_groups, group_rosters
SELECT course, group_name, 'no_folder' AS finding
FROM reporting_groups WHERE group_role = 'partner' AND folder_id IS NULL
UNION
SELECT course, group_name, 'no_roster'
FROM reporting_groups g ANTI JOIN group_rosters r ON r.course = g.course AND r.group_name = g.roster_name
UNION
SELECT course, group_name, 'not_in_catalog'
FROM reporting_groups ANTI JOIN group_catalog ON href <> '' AND split_part(row_text, chr(10), 1) = group_name
WHERE group_role = 'participant'
UNION
SELECT course, group_name, 'not_routed'
FROM group_rosters r ANTI JOIN reporting_groups g ON r.course = g.course AND r.group_name = g.roster_name
