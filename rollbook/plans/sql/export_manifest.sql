-- SQL cannot read MIME, so this needs a table parsed_notices with one classified row per notice.
SELECT course, file_name, kind, message_id, received_at, link,
       count(*) OVER (PARTITION BY course, file_name) - 1 AS superseded
FROM parsed_notices
WHERE link IS NOT NULL AND kind <> 'unknown' AND course NOT IN (SELECT course FROM parsed_notices WHERE wrong_course)
QUALIFY row_number() OVER (PARTITION BY course, file_name ORDER BY received_at DESC, message_id DESC) = 1
