SELECT submitted_at, count(*) AS occurrences,
       CASE WHEN regexp_full_match(submitted_at, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?')
            THEN try_strptime(submitted_at, '%m/%d/%Y %H:%M:%S') END AS submitted_ts
FROM (SELECT submitted_at FROM checkins UNION ALL SELECT submitted_at FROM survey_rows)
GROUP BY submitted_at
