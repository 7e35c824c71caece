-- One row per attendee and session, with the session that they attended before.
-- uses: attendance_log, numbered_sessions
SELECT *, lag(session_no) OVER own AS previous_no, row_number() OVER own AS visit_no
FROM (
    SELECT DISTINCT course, email, session_label, session_no
    FROM attendance_log JOIN numbered_sessions USING (course, session_label)
    WHERE email <> ''
)
WINDOW own AS (PARTITION BY course, email ORDER BY session_no)
