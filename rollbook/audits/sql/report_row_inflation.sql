-- uses: master_rows, current_progress, course_credentials
SELECT course, email, count(DISTINCT group_name) AS group_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM current_progress) p
        WHERE p.course = m.course AND p.email = m.email) AS progress_variants,
       greatest(count(DISTINCT row_ids), 1) AS answer_variants,
       (SELECT greatest(count(*), 1) FROM course_credentials c
        WHERE c.course = m.course AND c.email = m.email) AS credential_variants,
       count(*) AS master_rows
FROM master_rows m
GROUP BY course, email
HAVING count(*) > count(DISTINCT group_name)
