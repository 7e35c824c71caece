-- Each submission with its tab's questions and the answers that have a meaning of their own.
-- uses: module_tabs
WITH filled AS (
    SELECT course, row_id, tab_id, module_name, email, loaded_at, questions, reflective,
           coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
           coalesce(token, '') AS token, coalesce(submitted_at, '') AS submitted_at,
           CASE WHEN regexp_full_match(submitted_at, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?')
                THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END AS submitted_ts,
           [{'number': n, 'question': questions[n], 'answer': coalesce(answers[n], '')}
            FOR n IN generate_series(1, len(questions))] AS cells
    FROM survey_rows JOIN module_tabs USING (tab_id)
    WHERE email <> ''
)
SELECT *,
       rank() OVER (PARTITION BY course, module_name, email ORDER BY submitted_ts DESC NULLS LAST) = 1 AS is_latest,
       row_number() OVER (
           PARTITION BY course, module_name, email ORDER BY submitted_ts DESC NULLS LAST, row_id DESC
       ) = 1 AS is_current,
       CASE WHEN reflective IS NOT NULL THEN coalesce(
           array_to_string([c.answer FOR c IN cells IF regexp_matches(lower(c.question), reflective)], ' '), ''
       ) END AS concat_answers,
       [c.answer FOR c IN cells IF starts_with(c.question, 'Overall how do you rate')][1] AS rating,
       [c.answer FOR c IN cells IF starts_with(c.question, 'Thank')][1] AS consent,
       [c.answer FOR c IN cells IF ends_with(c.question, '..._1')][1] AS study_level,
       [c.answer FOR c IN cells IF ends_with(c.question, '..._2')][1] AS residency,
       study_level IN (
           'Completing a Bachelor''s degree',
           'Completing an apprenticeship or trades qualification',
           'Completing a College/CEGEP certificate or diploma',
           'Completing a University certificate or diploma'
       ) AND residency IN (
           'A Canadian citizen studying at a Canadian post-secondary institution',
           'A Canadian permanent resident studying at a Canadian post-secondary institution',
           'An international student studying at a Canadian post-secondary institution'
       ) AND [c.answer FOR c IN cells IF ends_with(c.question, 'this semester:')][1]
           = 'I will not have a current experiential or work integrated learning experience this semester' AS qualifies
FROM filled
