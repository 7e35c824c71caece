-- uses: current_progress, attendance_log
WITH RECURSIVE sightings AS (
    SELECT DISTINCT course, lower(trim(email, ' ')) AS address,
           CASE WHEN trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
                THEN [lower(trim(first_name, ' ')), lower(trim(last_name, ' '))] END AS name
    FROM (
        SELECT course, email, first_name, last_name FROM current_progress
        UNION ALL
        SELECT course, email, first_name, last_name FROM attendance_log
    )
    WHERE contains(email, '@')
), known AS (
    SELECT address, count(DISTINCT name) > 5 AS shared FROM sightings GROUP BY address
), personal AS (
    SELECT * FROM sightings JOIN known USING (address) WHERE NOT shared AND name IS NOT NULL
), links AS (
    SELECT DISTINCT a.address AS alias, b.address AS neighbour FROM personal a JOIN personal b USING (course, name)
), related AS (
    SELECT address, address AS alias FROM known
    UNION
    SELECT address, neighbour FROM related JOIN links USING (alias)
)
SELECT address, min(alias) AS person, count(*) AS addresses, shared FROM related JOIN known USING (address) GROUP BY ALL
