-- uses: reporting_groups
SELECT course, group_name, roster_name FROM reporting_groups WHERE group_role = 'participant'
