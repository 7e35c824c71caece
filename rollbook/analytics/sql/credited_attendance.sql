-- uses: enrolled_learners, attendance_log, learner_identities
WITH owners AS (
    SELECT course, email, person, count(*) OVER (PARTITION BY course, person) AS claims
    FROM enrolled_learners JOIN learner_identities ON address = lower(trim(email, ' '))
    WHERE NOT shared
), visits AS (
    SELECT course, email, session_label, true AS is_own FROM attendance_log
    UNION ALL
    SELECT o.course, o.email, session_label, false
    FROM attendance_log a
    JOIN learner_identities i ON address = lower(trim(a.email, ' '))
    JOIN owners o ON o.course = a.course AND o.person = i.person AND claims = 1
)
SELECT course, email, count(DISTINCT session_label) FILTER (is_own) AS own_sessions,
       count(DISTINCT session_label) AS credited_sessions
FROM enrolled_learners LEFT JOIN visits USING (course, email)
GROUP BY course, email
