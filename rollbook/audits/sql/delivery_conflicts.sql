-- uses: course_settings, partner_destinations
WITH planned AS (
    SELECT *, last_value(course) OVER same_file AS last_course,
           count(DISTINCT roster_name) OVER (PARTITION BY folder_id) AS groups_in_folder
    FROM partner_destinations JOIN course_settings USING (course)
    WHERE listed AND folder_id IS NOT NULL
    WINDOW same_file AS (
        PARTITION BY folder_id, report_name ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
)
SELECT course, group_name, folder_id, nullif(last_course, course) AS replaced_by, groups_in_folder - 1 AS other_groups
FROM planned
WHERE last_course <> course OR groups_in_folder > 1
