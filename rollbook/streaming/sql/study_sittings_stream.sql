-- uses: module_submissions
WITH timely AS (
    SELECT course, email, module_name, submitted_ts,
           submitted_ts > lag(submitted_ts) OVER (PARTITION BY course, email ORDER BY submitted_ts)
               + INTERVAL 30 MINUTES AS after_gap
    FROM module_submissions
    WHERE loaded_at BETWEEN submitted_ts AND submitted_ts + INTERVAL 30 DAYS
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY course, email ORDER BY submitted_ts) AS sitting FROM timely
)
SELECT course, email, min(submitted_ts) AS started_at, max(submitted_ts) AS ended_at, count(*) AS submissions,
       count(DISTINCT module_name) AS modules
FROM numbered
GROUP BY course, email, sitting
