-- Every run of words in a document, compared with every passage of the benchmark.
WITH texts AS (
    SELECT
        kind,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
),
passages AS (
    SELECT id, size, array_to_string(words[place : place + size - 1], ' ') AS run
    FROM (SELECT *, least(len(words), 13) AS size FROM texts WHERE kind = 'item' AND len(words) > 0),
        unnest(range(1, len(words) - size + 2)) p(place)
),
runs AS (
    SELECT
        id AS doc_id,
        size,
        unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[p : p + size - 1], ' ') FOR p IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM passages)
    WHERE kind = 'document'
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT id::VARCHAR)) AS items
    FROM runs JOIN passages USING (size, run), unnest(range(place, place + size)) w(word)
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE kind = 'document'
