-- uses: master_rows, answer_combinations, module_submissions
WITH shown AS (
    SELECT course, row_ids,
           max(submitted_at) FILTER (module_name = 'Request a micro-credential') AS requested_at,
           max(rating) FILTER (module_name = 'Feedback') AS rating,
           bool_or(qualifies) FILTER (module_name = 'Before You Begin + Welcome Survey') AS qualifies
    FROM (SELECT course, row_ids, unnest(row_ids) AS row_id FROM answer_combinations)
    JOIN module_submissions USING (course, row_id)
    GROUP BY course, row_ids
)
SELECT course, email, group_name, first_name, last_name, credential_status, notes, last_sign_in, requested_at,
       company, attendance_count, pct_completed, rating,
       CASE WHEN contains(course, 'Fall 2022') THEN NULL WHEN qualifies THEN 'Yes' ELSE '' END AS eligibility
FROM master_rows LEFT JOIN shown USING (course, row_ids)
