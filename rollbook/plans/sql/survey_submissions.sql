-- uses: module_submissions
SELECT course, row_id, tab_id, module_name, email, token, submitted_at, submitted_ts, loaded_at,
       len([c FOR c IN cells IF c.answer <> ''])::INTEGER AS answered
FROM module_submissions
