-- uses: export_manifest
SELECT message_id, course, received_at, link, kind, file_name, wrong_course,
       message_id IN (SELECT message_id FROM export_manifest) AS in_manifest
FROM parsed_notices
