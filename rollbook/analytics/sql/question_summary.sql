-- uses: latest_answers
WITH given AS (
    SELECT course, column_name, nullif(trim(answer, ' '), '') AS reply,
           count(reply) OVER (PARTITION BY course, column_name, reply) AS frequency
    FROM latest_answers
)
SELECT course, column_name, count(*) AS submissions, count(reply) AS answered,
       count(DISTINCT reply) AS distinct_answers,
       first(reply ORDER BY frequency DESC, reply) AS top_answer, max(frequency) AS top_count,
       avg(length(reply)) AS mean_length
FROM given
GROUP BY course, column_name
