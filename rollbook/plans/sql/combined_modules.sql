-- uses: answer_combinations, module_submissions
SELECT course, email, count(*)::INTEGER AS modules,
       max(submitted_at) FILTER (module_name = 'Request a micro-credential') AS requested_at,
       max(rating) FILTER (module_name = 'Feedback') AS rating,
       bool_or(qualifies IS TRUE AND module_name = 'Before You Begin + Welcome Survey') AS eligible
FROM (SELECT course, row_ids, unnest(row_ids) AS row_id FROM answer_combinations)
JOIN module_submissions USING (course, row_id)
GROUP BY course, email, row_ids
