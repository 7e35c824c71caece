WITH listed AS (SELECT unnest(listings) AS listing_no, file_name FROM downloads)
SELECT listing_no, file_name FROM listed WHERE listing_no IS NOT NULL AND NOT ends_with(file_name, '.crdownload')
EXCEPT
SELECT listing_no + 1, file_name FROM listed
