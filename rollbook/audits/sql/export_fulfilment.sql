-- SQL cannot read MIME, so this needs a table parsed_notices with one classified row per notice.
-- uses: export_requests, reporting_groups
WITH requested AS (
    SELECT DISTINCT course, kind, coalesce(group_name, '') AS group_name, roster_name
    FROM export_requests LEFT JOIN reporting_groups USING (course, group_name)
), announced AS (
    SELECT r.course, r.kind, group_name, count(n.message_id) AS notices,
           last(n.message_id ORDER BY received_at, n.message_id) FILTER (n.link IS NOT NULL) AS message_id,
           last(n.link ORDER BY received_at, n.message_id) FILTER (n.link IS NOT NULL) AS link
    FROM requested r
    LEFT JOIN parsed_notices n ON n.course = r.course AND report_type = 'Progress Report'
        AND CASE r.kind WHEN 'progress' THEN n.kind = 'course' ELSE n.kind = 'group' AND report_name = roster_name END
    GROUP BY r.course, r.kind, group_name
)
SELECT course, kind, group_name, notices, message_id,
       CASE WHEN notices = 0 THEN 'no_notice'
            WHEN link IS NULL THEN 'no_link'
            WHEN link IN (SELECT source_url FROM downloads WHERE file_name NOT LIKE '%.crdownload') THEN 'downloaded'
            WHEN link IN (SELECT source_url FROM downloads) THEN 'unfinished'
            ELSE 'not_downloaded' END AS status
FROM announced
