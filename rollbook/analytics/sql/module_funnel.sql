-- uses: module_tabs, module_submissions, enrolled_learners
WITH steps AS (
    SELECT course, module_name,
           (row_number() OVER (PARTITION BY course ORDER BY min(tab_no), module_name))::INTEGER AS step_no
    FROM module_tabs GROUP BY course, module_name
), reached AS (
    SELECT course, step_no, count(*) OVER (PARTITION BY course, email ORDER BY step_no) AS steps_so_far,
           max(step_no) OVER (PARTITION BY course, email) AS last_step
    FROM (SELECT DISTINCT course, email, module_name FROM module_submissions)
    JOIN enrolled_learners USING (course, email)
    JOIN steps USING (course, module_name)
)
SELECT course, module_name, step_no,
       (SELECT count(*) FROM enrolled_learners e WHERE e.course = steps.course) AS enrolled,
       count(last_step) AS answered, count(*) FILTER (steps_so_far = step_no) AS answered_all,
       count(*) FILTER (last_step = step_no) AS stopped_here
FROM steps LEFT JOIN reached USING (course, step_no)
GROUP BY course, module_name, step_no
