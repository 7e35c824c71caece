-- uses: module_submissions
SELECT course, module_name, email, count(*) AS submissions, count(*) - count(submitted_ts) AS unreadable,
       max(submitted_ts) AS latest_ts, strftime(max(submitted_ts), '%-m/%-d/%Y %-H:%M:%S') AS latest_text
FROM module_submissions
GROUP BY course, module_name, email
