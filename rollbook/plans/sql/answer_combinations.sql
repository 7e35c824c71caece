-- One row per learner and choice of one distinct latest submission from each module, added module by module.
-- uses: module_submissions, group_members
WITH RECURSIVE variants AS (
    SELECT course, email, module_name, min(row_id) AS row_id,
           dense_rank() OVER (PARTITION BY course, email ORDER BY module_name) AS step
    FROM module_submissions SEMI JOIN group_members USING (course, email)
    WHERE is_latest
    GROUP BY course, email, module_name, token, first_name, last_name, submitted_at, [c.answer FOR c IN cells]
), chosen AS (
    SELECT course, email, step, [row_id] AS row_ids FROM variants WHERE step = 1
    UNION ALL
    SELECT v.course, v.email, v.step, list_append(c.row_ids, v.row_id)
    FROM chosen c JOIN variants v ON (v.course, v.email, v.step) = (c.course, c.email, c.step + 1)
)
SELECT course, email, row_ids FROM chosen QUALIFY step = max(step) OVER (PARTITION BY course, email)
