-- uses: module_tabs
WITH asked AS (
    SELECT course, module_name, question, min(number)::INTEGER AS question_no
    FROM module_tabs, unnest(questions) WITH ORDINALITY AS header(question, number)
    WHERE question IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT module_name, question, first(question_no ORDER BY courses DESC, question_no) AS usual_no,
           sum(courses)::BIGINT AS courses_with
    FROM (SELECT module_name, question, question_no, count(*) AS courses FROM asked GROUP BY ALL)
    GROUP BY module_name, question
)
SELECT course, module_name, question, CASE WHEN question_no IS NULL THEN 'missing' ELSE 'moved' END AS finding,
       question_no, usual_no, courses_with
FROM (SELECT DISTINCT course, module_name FROM module_tabs)
JOIN usual USING (module_name)
LEFT JOIN asked USING (course, module_name, question)
WHERE question_no IS DISTINCT FROM usual_no
