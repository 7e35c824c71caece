-- Every document is taken through every order of the five filters.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
               CASE WHEN len(words) < 200 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct(string_split(filter_order, ''))) = 5
), steps AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, orders, range(1, 6) AS numbers(step)
)
SELECT part, filter_order, step::INTEGER AS step,
       count(*) FILTER (NOT gone AND NOT fails) AS kept,
       count(*) FILTER (NOT gone AND fails) AS removed,
       count(*) FILTER (gone AND fails) AS redundant,
       count(*) FILTER (failed = filter_order[step]) AS unique_fails,
       count(*) FILTER (NOT gone AND fails AND quality = 1) AS good_lost,
       count(*) FILTER (NOT gone AND fails AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM steps
GROUP BY part, filter_order, step
