-- uses: numbered_sessions, session_visits, enrolled_learners
SELECT course, session_label, session_no, check_ins, count(visit_no) AS attendees, count(saved_at) AS enrolled,
       count(*) FILTER (visit_no = 1) AS first_timers, count(*) FILTER (previous_no = session_no - 1) AS returners
FROM numbered_sessions
LEFT JOIN session_visits USING (course, session_label, session_no)
LEFT JOIN enrolled_learners USING (course, email)
GROUP BY course, session_label, session_no, check_ins
