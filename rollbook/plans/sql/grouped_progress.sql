-- uses: current_progress, group_rosters
SELECT course, group_name, email, first_name, last_name, company, pct_completed, last_sign_in, started_at
FROM current_progress JOIN group_rosters USING (course, email)
