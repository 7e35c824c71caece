-- uses: reporting_groups
SELECT course, group_name, roster_name, group_name || ' Progress Report.csv' AS report_name, folder_id
FROM reporting_groups
WHERE group_role = 'partner'
