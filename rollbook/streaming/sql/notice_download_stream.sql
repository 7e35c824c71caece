-- SQL cannot read MIME, so this needs a table parsed_notices with one classified row per notice.
SELECT message_id, course, received_at, file_id,
       (epoch_us(saved_at) - epoch_us(received_at)) // 1000000 AS wait_seconds
FROM parsed_notices
LEFT JOIN downloads d ON source_url = link AND NOT ends_with(d.file_name, '.crdownload')
    AND saved_at BETWEEN received_at AND received_at + INTERVAL 24 HOURS
WHERE link IS NOT NULL
