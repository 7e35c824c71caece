-- uses: numbered_sessions, session_visits
WITH runs AS (
    SELECT course, email, count(*) AS run_length, max(session_no) AS last_no,
           arg_min(session_label, session_no) AS first_label
    FROM session_visits
    GROUP BY course, email, session_no - visit_no
)
SELECT course, email, sum(run_length)::INTEGER AS sessions, max(run_length)::INTEGER AS longest_streak,
       first(first_label ORDER BY run_length DESC, last_no) AS streak_start,
       max(final_no) - max(last_no) AS missed_since
FROM runs JOIN (SELECT course, max(session_no) AS final_no FROM numbered_sessions GROUP BY course) USING (course)
GROUP BY course, email
